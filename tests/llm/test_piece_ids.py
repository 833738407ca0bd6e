"""Token ids of pieces equal those of the tokenizer for whole texts."""

import numpy as np

from rollcall.llm.inputs import tokenizer_file
from rollcall.llm.packing import PieceIds
from rollcall.llm.token_counts import load_tokenizer


def test_pieces_give_the_ids_of_the_whole_text():
    # Made-up texts: the mark between pieces inside a text, odd white space, combining marks and empty texts.
    texts = ["", " ", "a\x00b \x00 c", "\x00", "it's  the\nend, isn't\tit?", "e\u0301te\u0301 \u0301x", "42 \u00a0 7\u2003z 日本語 🙂", "x" * 5000]
    path = tokenizer_file("word_bpe_49k.json")
    pieces, whole = PieceIds(path), load_tokenizer(path)
    for text in [*texts, " ".join(texts)]:
        expected = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(pieces.encode(text), "<u4").tolist() == expected
