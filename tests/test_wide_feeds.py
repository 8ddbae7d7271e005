"""Schema evolution tests for a feed that keeps adding fields. All documents, malformed or not, are synthetic."""

from feedwright.plans.events.evolution import OTHER_FIELDS_COLUMN, EvolvingTable
from feedwright.sources.tables import LANDING_SCHEMAS
from tests.awkward import JANUARY
from tests.support import collect_sorted_rows


def test_fields_beyond_max_fields_are_stored_in_map_column(spark, frame, table):
    evolving_table = EvolvingTable(spark, table, "id BIGINT", max_fields=2)

    def load_docs(*json_docs: str) -> list[tuple]:
        docs_df = frame(
            LANDING_SCHEMAS["event_docs"],
            [(doc_id, JANUARY, doc) for doc_id, doc in enumerate(json_docs)],
        )
        return collect_sorted_rows(evolving_table.load(docs_df), "added_columns")

    assert load_docs('{"id":1,"a":"x"}') == [("a",)]
    assert load_docs(
        '{"id":2,"a":"y","b":{"c":[1]},"_other_fields":7}', '{"id":3}', "{"
    ) == [("_other_fields,b",)]
    assert collect_sorted_rows(spark.table(table), "id", "a", OTHER_FIELDS_COLUMN) == [
        (1, "x", None),
        (2, "y", [("b", '{"c":[1]}'), ("_other_fields", "7")]),
        (3, None, []),
    ]
