from __future__ import annotations

import base64
import os
import random
import time

import pytest
import sentencepiece

from martsmith.llm.token_counts import PieceCounter, count_tokens


@pytest.fixture()
def model() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_counts_equal_those_of_the_tokenizer(spark, model, rows):
    pick = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "a", "aa", "the", "ing", "▁", "é", "日本", "𝒳", "\u0301", "<s>", "</s>", "<0x0A>", "<unk>", "0", ".", "==",
             "http://", "Straße", "\r\n", "\u00a0", "xyxy", "\x00"]
    texts = [t for _, t, *_ in rows] + ["".join(pick.choices(parts, k=pick.randint(1, 60))) for _ in range(2000)]
    texts += ["".join(pick.choices("abcdefghij", k=20_000)), " " * 5000, "a" * 5000, "ab" * 5000 + " "]
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    table = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    got = {r.n: r.tokens for r in table.select("n", count_tokens(table.text, model).alias("tokens")).collect()}
    for n, text in enumerate(texts):
        assert got[n] == len(library.encode(text or "")), repr(text)[:200]


@pytest.mark.parametrize("run", [
    lambda pick, n: "".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=n)),
    lambda pick, n: "".join(pick.choices("etaoinsh", k=n)),
    lambda pick, n: base64.b64encode(pick.randbytes(3 * n // 4)).decode(),
    lambda pick, n: "ationtheinger" * (n // 13),
    lambda pick, n: "aab" * (n // 3),
], ids=["letters", "frequent letters", "base64", "repeated words", "equal pairs"])
def test_a_million_characters_without_a_space(model, run):
    text = run(random.Random(5), 1_000_000)
    with open(model, "rb") as file:
        counter = PieceCounter(file.read())
    start = time.perf_counter()
    counted = counter.count([text])
    assert time.perf_counter() - start < 30
    assert counted == [len(sentencepiece.SentencePieceProcessor(model_file=model).encode(text))]


def test_short_runs_of_few_letters(model):
    pick = random.Random(6)
    with open(model, "rb") as file:
        counter = PieceCounter(file.read())
    texts = ["".join(pick.choices(letters, k=pick.randint(1, 90))) for letters in ("aab", "etaoinsh", "0=-_", "thea ") for _ in range(5000)]
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert counter.count(texts) == [len(tokens) for tokens in library.encode(texts)]
