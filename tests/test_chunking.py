import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotline.operators.chunking import ChunkingConfig
from tests import brute_force

TEXT_FRAGMENTS = ["a", "bc", "😀" * 7, " ", " ", "\n", "\n\n", "\xa0", "\x1f"]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join)


@pytest.mark.parametrize(
    ("text", "lengths"),
    [
        ("", []),
        (" \n\xa0" * 400, []),
        ("a" * 500, [500]),
        ("a" * 501, [500, 101]),
        ("a" * 1200, [500, 500, 400]),
        ("a" * 300 + "\n\n" + "b" * 300, [300, 300]),
        (" ".join(["abcd"] * 200), [499, 499, 199]),
    ],
    ids=[
        "empty",
        "blank",
        "just fits",
        "one over",
        "one long word",
        "two paragraphs",
        "short words",
    ],
)
def test_chunk_lengths(text, lengths):
    assert [len(chunk) for chunk in ChunkingConfig().split(text)] == lengths


@settings(max_examples=1500, deadline=None, database=None)
@given(text=TEXTS, size=st.integers(1, 20), overlap=st.integers(0, 19))
def test_chunks_match_brute_force(text, size, overlap):
    chunks = ChunkingConfig(size, overlap % size).split(text)
    assert chunks == brute_force.chunk_text(text, size, overlap % size)
    assert all(0 < len(chunk) <= size for chunk in chunks)


@settings(deadline=None, database=None)
@given(text=TEXTS, size=st.integers(1, 20))
def test_chunking_without_overlap_drops_only_whitespace(text, size):
    assert "".join("".join(ChunkingConfig(size, 0).split(text)).split()) == "".join(
        text.split()
    )


def test_overlap_must_be_smaller_than_chunk_size():
    with pytest.raises(ValueError):
        ChunkingConfig(100, 100)
