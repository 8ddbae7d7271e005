import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from feedwright.llm.batches import Words, slice_text_batches, rebatch_by_group
from tests.llm.brute_force import spaced_words


@given(st.lists(st.integers(0, 6)), st.integers(1, 5))
def test_rebatch_by_group_preserves_rows_without_splitting_groups(values, batch_size):
    values.sort()
    batches = [
        pa.record_batch({"g": values[i : i + batch_size]})
        for i in range(0, len(values), batch_size)
    ]
    rebatched = [batch["g"].to_pylist() for batch in rebatch_by_group(batches, "g")]
    assert [value for batch in rebatched for value in batch] == values
    assert sum(len(set(batch)) for batch in rebatched) == len(set(values))


@given(st.lists(st.text("ab é\t\n\x1c\xa0")), st.integers(1, 20))
def test_slice_text_batches_preserves_words_of_every_text(texts, max_bytes):
    actual_words = []
    for batch in slice_text_batches(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], max_bytes
    ):
        words = Words.of(batch["text"])
        actual_words += [
            words.vocabulary.take(words.ids[words.owners == i]).to_pylist()
            for i in range(len(batch))
        ]
    assert actual_words == list(map(spaced_words, texts))
