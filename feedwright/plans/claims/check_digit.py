"""Check digit validation for provider IDs (NPIs), as an example of a vectorized function."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from feedwright.operators.custom import map_series

# Card issuer prefix prepended to an NPI for the Luhn check.
ISSUER_PREFIX = "80840"
NPI_DIGITS = 10


def passes_luhn(npis: pd.Series) -> pd.Series:
    """Return whether each NPI is ten digits with a valid check digit, or null for a null NPI."""
    is_valid = npis.str.fullmatch(f"[0-9]{{{NPI_DIGITS}}}").astype("boolean")
    well_formed_mask = is_valid.fillna(False).to_numpy(dtype=bool)
    digit_bytes = "".join(ISSUER_PREFIX + npis[well_formed_mask]).encode()
    digits = np.frombuffer(digit_bytes, np.uint8).reshape(
        -1, len(ISSUER_PREFIX) + NPI_DIGITS
    ) - ord("0")
    doubled = 2 * digits[:, -2::-2]
    checksum = digits[:, ::-2].sum(axis=1) + np.where(
        doubled > 9, doubled - 9, doubled
    ).sum(axis=1)
    is_valid[well_formed_mask] = checksum % 10 == 0
    return is_valid


def with_check_digit(claims: DataFrame) -> DataFrame:
    """Add a ``check_ok`` column to detect mistyped NPIs that still have ten digits."""
    return map_series(claims, "provider_npi", passes_luhn, "boolean", "check_ok")
