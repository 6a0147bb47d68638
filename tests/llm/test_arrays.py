import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from revtally.llm.arrays import TokenizedBatch, slice_batch, merge_spans, chunk_texts


@given(
    st.lists(st.none() | st.text("ab\0é😀 \t\n\v\f\r\x1c\xa0", max_size=40), min_size=1)
)
def test_tokenizes_on_ascii_whitespace_and_hashes_token_bytes(texts):
    batch = TokenizedBatch.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [(text or "").encode().split() for text in texts]
    tokens = [batch.passage(i, i + 1) for i in range(len(batch.starts))]
    assert batch.counts.tolist() == [len(doc_tokens) for doc_tokens in expected]
    assert tokens == [token for doc_tokens in expected for token in doc_tokens]
    hashes = batch.hashes().tolist()
    assert (
        len(set(tokens))
        == len(set(hashes))
        == len(set(zip(tokens, hashes, strict=True)))
    )


@given(st.lists(st.integers(0, 300), max_size=50))
def test_slice_batch_preserves_rows_and_respects_size_limits(sizes):
    batch = pa.record_batch(
        {"text": pa.array(["x" * size for size in sizes], pa.string())}
    )
    slices = list(slice_batch(batch, max_bytes=200, max_rows=4))
    assert [len(text) for part in slices for text in part["text"].to_pylist()] == sizes
    assert all(
        len(part) == 1 or (len(part) <= 4 and part.nbytes <= 200) for part in slices
    )


@given(st.none() | st.binary() | st.text("aé工😀").map(str.encode), st.integers(1, 9))
def test_chunks_concatenate_to_decoded_text_for_any_chunk_size(data, chunk_bytes):
    chunks = [
        chunk[0].as_py()
        for chunk in chunk_texts(pa.array([data], pa.binary()), chunk_bytes)
    ]
    assert "".join(chunks) == (data or b"").decode(errors="replace")
    assert all(0 < len(chunk) <= chunk_bytes + 3 for chunk in chunks)


def test_merges_adjacent_and_overlapping_spans():
    assert merge_spans([(8, 9), (0, 5), (1, 2), (5, 7)]) == [(0, 7), (8, 9)]
