"""Synthetic text data for the tests."""

import random

_SYLLABLES = "ka lo mi ren tu sha vo ni pel ar um zo".split()


def words(rng: random.Random, word_count: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(word_count)
    ]


def generate_prose(rng: random.Random, word_count: int) -> str:
    """Generate sentences of synthetic words mixed with real stop words, ``word_count`` words in total."""
    tokens = [
        rng.choice(["the", "of", "and"]) if i % 5 == 2 else word
        for i, word in enumerate(words(rng, word_count))
    ]
    return " ".join(word + "." * (i % 11 == 10) for i, word in enumerate(tokens))


_rng = random.Random(1)
_REPEATED_TEXT = generate_prose(_rng, 90)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "ONE"),
    (6, "Äpfel und \U0001f600 naïve café\n\nÄPFEL İ ß \x00 x\x1cy"),
    (7, _REPEATED_TEXT),
    (7, _REPEATED_TEXT),
    (8, generate_prose(_rng, 60)),
    (8, generate_prose(_rng, 70)),
    (None, generate_prose(_rng, 80)),
    (None, None),
    (-9, generate_prose(_rng, 30_000)),
    (10, "a" * 3000),
    (11, "la " * 700),
    (2**62, "12345 ... !!!"),
]
