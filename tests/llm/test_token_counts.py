import os
import random

import pytest
from tokenizers import Tokenizer

from sparkfolio.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def tokenizer_path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts():
    rng = random.Random(3)
    letters = "aab eét'sTHEΣσİKßǅ \t\n\x0b\x1c\x85\xa0​　́½٥e9!?%&\U0001f600中한|<>"
    texts = ["", " ", "a", "it's we'll THEY'RE", "<|endoftext|>", "x<|startoftext|><|endoftext|> y <|endoftext", "A" * 5000, "ΣΣ ΟΔΟΣ",
             "été É", "1234 5,6", "word " * 3000]
    return texts + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(1500)]


def test_counts_equal_the_library(spark, tokenizer_path):
    texts = odd_texts()
    library = Tokenizer.from_file(tokenizer_path)
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    found = {r.doc_id: r.n_tokens for r in count_tokens(docs, tokenizer_path).collect()}
    wrong = [(t, e, found[i]) for i, (t, e) in enumerate(zip(texts, expected)) if found[i] != e]
    assert not wrong


def test_null_and_empty_table(spark, tokenizer_path):
    docs = spark.createDataFrame([(None, None, 1)], "doc_id long, text string, more int")
    assert count_tokens(docs, tokenizer_path).collect() == [(None, None, 1, 0)]
    assert count_tokens(docs.limit(0), tokenizer_path).count() == 0
