"""Ids of odd texts, made up for these tests, are those of the tokenizers library."""

import os

import numpy as np
import pytest

from ledgerframe.llm.encoding import text_encoder

TEXTS = [
    "", " ", "\t\n", "J̌Á H̱.", "it's. IT'S, A.. b.) c!? d! \n\nΑΣ. É.", "A'S 'Tis '", "　 a\x85b. \x1c c", "x" * 9000, " " * 9000 + "x",
    "<|endoftext|> a", "日本語 text. Next line\nnext, line", "".join(f"a{chr(c)} {chr(c)}1{chr(c)}b. " for c in range(1, 1500)),
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_library(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, encode = Tokenizer.from_file(path), text_encoder(path)
    library.encode_special_tokens = True
    for text in TEXTS:
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
