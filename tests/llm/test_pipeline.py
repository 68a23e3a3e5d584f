import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

FOX = " ".join(f"The quick brown fox number {i} jumps." for i in range(12))
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def stages(spark, rows):
    docs, out = spark.createDataFrame(rows, COLUMNS), {}
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stage(spark, docs, "")
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        assert name == "packing" or docs.columns == columns
        out[name] = {r["doc_id"]: r for r in docs.collect()}
    return out


def test_decisions_take_effect(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    footer = "All rights reserved by the owner."
    rows = [
        (1, f"{FOX}\n{footer}", "en", "a", 1),
        (2, FOX + " And more.", None, None, None),
        (3, f"One text of its own.\n{footer}", "en", "a", 1),
        (4, f"Another text, again of its own.\n{footer}", "en", "a", 1),
        (5, "12 34", "en", "a", 1),
        (6, None, "en", "a", 1),
        (7, f"Before it. {FOX} After it, {' '.join('abcdefghijklmnopqrstuvwxyz' * 4)}", "en", "b", 1),
        (None, "No id here.", "en", "a", 1),
        (8, "Said twice.", "en", "a", 1),
        (8, "Said twice.", "en", "a", 1),
    ]
    got = stages(spark, rows)
    assert sorted(got["language_id"]) == [1, 2, 3, 4, 7, 8]
    assert got["line_dedup"][3]["text"] == "One text of its own." and footer in got["line_dedup"][4]["text"]
    assert sorted(got["near_dedup"]) == [1, 3, 4, 7, 8]
    cut = got["substring_dedup"][7]
    assert cut["text"].startswith("Before it. After it, a b") and cut["n_chars"] == len(cut["text"])
    assert sorted(got["packing"]) == [1, 3, 4, 7, 8]
    theirs = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, piece in got["packing"].items():
        assert piece["ids"] == theirs.encode(got["substring_dedup"][i]["text"], add_special_tokens=False).ids + [0]


def test_unlabelled_documents_stay(spark):
    texts = ["One text.", "Ein Text.", "é", "12 34", "", None]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], COLUMNS)
    assert sorted(r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [0, 1, 2]


def test_unwanted_languages_go(spark):
    """Only English is labelled, so a Russian text leaves and an unlabelled English one stays."""
    english = [f"The fox number {i} jumps over the lazy dog and runs into the wood." for i in range(30)]
    rows = [(i, t, "en" if i else None, None, None) for i, t in enumerate(english)]
    rows += [(99, "Кошка сидит на окне и смотрит на птиц, которые летят над лесом.", None, None, None)]
    docs = spark.createDataFrame(rows, COLUMNS)
    assert sorted(r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()) == list(range(30))


def test_empty_table(spark):
    if os.environ.get("TOKENIZER_DIR"):
        assert not any(stages(spark, []).values())


def test_packing_fills_small_gaps(spark):
    """Two tasks pack a text each, and both texts fit one sequence."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.createDataFrame([(i, " word" * n, None, None, None) for i, n in enumerate((2041, 4))], COLUMNS)
    got = corpus_pipeline.packed(spark, docs.coalesce(1).repartition(2), "").collect()
    assert len(got) == 2 and len({r["sequence_id"] for r in got}) == 1
