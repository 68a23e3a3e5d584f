import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm import bpe

TEXTS = [
    "It's a test, isn't it?  Two  spaces\n\n and\ttabs \n end ",
    "  leading", " ", " nbsp  em　x", "aaaa aaaaa aaaaaaaaaaa", "x" * 3000,
    "before<|endoftext|>after <|endoftext|> <|endoftext|>", "é" * 9 + "日本語のテキスト 123 4567",
    "\x1c \x1f\x85 odd", "🙂🙃 👩‍👩‍👧", "http://a.b/c?d=e&f  =", "'re 'RE ' s",
]


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def both(path):
    return bpe.load(bpe.tokenizer_file(path)), Tokenizer.from_file(path)


def ids(model, texts):
    return [np.frombuffer(x, "<u4").tolist() for x in model.encode(texts)]


def test_chosen_texts(both):
    ours, theirs = both
    assert ids(ours, TEXTS) == [theirs.encode(t, add_special_tokens=False).ids for t in TEXTS]


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text(alphabet="ab 'sthe\n\t1é<|>!", max_size=40)))
def test_any_text(both, text):
    ours, theirs = both
    want = theirs.encode(text, add_special_tokens=False).ids
    assert ids(ours, [text]) == [want]
    assert ours.decode(want) == theirs.decode(want, skip_special_tokens=False) == text


def test_table(path, documents, odd_texts):
    model_json, theirs = bpe.tokenizer_file(path), Tokenizer.from_file(path)
    texts = odd_texts + TEXTS
    got = bpe.decode_ids(bpe.encode_texts(documents(texts), model_json), model_json)
    want = [(i, theirs.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in enumerate(texts)]
    assert sorted(map(tuple, got.collect())) == want
    assert bpe.encode_texts(documents([]), model_json).count() == 0
