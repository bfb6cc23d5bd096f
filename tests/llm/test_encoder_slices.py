"""Token ids are computed over bounded slices of a text column."""

import pyarrow as pa

from ledgerloom.llm.queries import tokenizer_file
from ledgerloom.llm.tokens import WordEncoder


def test_a_slice_holds_at_most_a_megabyte_of_texts():
    with open(tokenizer_file(), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    text = "one two " * 75_000
    slices = list(encoder.encode(pa.array([text] * 4)))
    assert [i for i, _, _ in slices] == [0, 1, 2, 3]
    assert {ids.tobytes() for _, ids, _ in slices} == {slices[0][1].tobytes()} and len(slices[0][1]) >= 150_000
