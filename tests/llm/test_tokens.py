"""Token ids from the word cache equal those of the tokenizer itself."""

import os

import numpy as np
import pytest

from panelkit.llm.token_cache import TokenCache

TEXTS = [
    None, "", " ", "one two  three\n\nfour\t five ", "it's don't I'LL x's", "a<|endoftext|>b <|endoftext|>", "É tâche ñandú Straße ΟΔΟΣ İx",
    "été e ́", "x y z\x1cw \x85", "12345 a1b2 ,,!! %%% a.b,c", "\r\nline\rbreak", "汉字 かな 한국어", "word " * 500, "²½ Ⅷ _a_",
    "end.\nNext, one;\n\nTwo' x', y'' it's' (a) b's. İ, xİ.%% é̸= e≠ \n.c \nd\n", "\nfirst,\r\nsecond. \n third",
    "слово, Ещё-раз (да)! état, ÑANDÚ; foo_bar<|endoftext|>.baz word<|endoftext|>, don't.",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizer(name):
    cache = TokenCache(os.path.join(os.environ["TOKENIZER_DIR"], name))
    for _ in range(2):
        for text, ids in zip(TEXTS, cache.encode(TEXTS), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == cache.tokenizer.encode(text or "", add_special_tokens=False).ids, text
