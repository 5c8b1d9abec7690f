"""Quality scores and languages on documents that were not learned from, and on odd ones."""

from __future__ import annotations

import numpy as np
import pytest
from corpus_rows import documents, no_documents, odd_documents

from paymart.llm import jobs, language, quality


def test_quality_of_held_out_documents(spark, mid_dir):
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{mid_dir}/labels.parquet").collect()}
    rows = jobs.quality_scores(spark, mid_dir).collect()
    assert len(rows) == spark.read.parquet(f"{mid_dir}/documents.parquet").count()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)
    held = [(r["score"], labels[r["doc_id"]]) for r in rows if r["held_out"] and labels.get(r["doc_id"]) is not None]
    good, bad = ([s for s, y in held if y == want] for want in (1, 0))
    assert np.mean([(a > b) + (a == b) / 2 for a in good for b in bad]) > 0.97
    assert np.mean([s >= 0.5 for s in good]) > 0.95
    assert np.mean([s < 0.5 for s in bad]) > 0.8


def test_attention_finds_the_passage_that_counts():
    """Bags are bad if one of their many passages is; only the bag is labelled."""
    rng = np.random.default_rng(0)

    def bags(n: int) -> tuple[list[np.ndarray], np.ndarray]:
        marks, made = rng.integers(0, 2, n), []
        for y in marks:
            x = rng.normal(0, 0.3, (rng.integers(3, 12), quality.FEATURES)).astype(np.float32)
            x[rng.integers(len(x)), :20] += 0 if y else 1.5
            made.append(x)
        return made, marks

    model = quality.AttentionModel().fit(*bags(600))
    tests, marks = bags(300)
    at = np.cumsum([0, *map(len, tests)])
    scores = model.scores(np.concatenate(tests), at)
    assert ((scores >= 0.5) == marks).mean() > 0.95
    weights = model._forward(np.concatenate(tests), at[:-1])["weight"]
    told = [weights[a:b].argmax() == x[:, :20].mean(axis=1).argmax() for x, y, a, b in zip(tests, marks, at, at[1:]) if not y]
    assert np.mean(told) > 0.9


def test_languages_of_held_out_documents(spark, mid_dir):
    known = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang").collect()}
    rows = jobs.document_languages(spark, mid_dir).collect()
    assert len(rows) == len(known)
    held = [r["lang_pred"] == known[r["doc_id"]] for r in rows if r["held_out"] and known[r["doc_id"]]]
    assert np.mean(held) > 0.97


def test_related_languages_are_told_apart(spark):
    """Texts of random words from two vocabularies that share most of their words."""
    rng = np.random.default_rng(1)
    shared = ["de", "la", "un", "casa", "nova", "porta", "mar", "sol"]
    own = {"es": ["el", "los", "pero", "hoy"], "pt": ["os", "uma", "mas", "hoje"], "de": ["der", "und", "nicht", "haus", "zwölf", "straße"]}
    rows = [(i, " ".join(rng.choice((shared if v != "de" else []) + own[v] * 2, 40)), v) for i, v in enumerate(rng.choice(list(own), 400).tolist())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs, docs["doc_id"] < 200)
    assert set(model.pairs) == {("es", "pt")}
    found = language.identify(docs.where("doc_id >= 200"), model).collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in found]) > 0.97


def test_odd_rows(spark):
    docs = odd_documents(spark)
    model = language.train(docs)
    rows = language.identify(docs, model).collect()
    assert len(rows) == docs.count()
    assert all((r["lang_pred"] == "und") == (not any(map(str.isalpha, r["text"] or ""))) and r["row"] == "kept" for r in rows)
    labels = spark.createDataFrame([(1, 1), (5, 0), (6, None), (None, 1), (2, 1), (99, 0)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    assert all(0 <= r["score"] <= 1 for r in quality.score(docs, model).collect())
    assert quality.keep_good(docs, model, 0).count() == docs.count()
    assert quality.keep_good(docs, model).columns == docs.columns
    nothing = no_documents(spark)
    assert quality.score(nothing, quality.train(nothing, labels)).count() == 0
    assert language.identify(documents(spark, {1: "some text"}), language.train(nothing)).first()["lang_pred"] == "und"


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, 0), (3, 0)], [(1, 1), (2, 1)], [(1, None), (77, 1), (2, 0)]])
def test_without_both_labels_every_document_stays(spark, marks):
    docs = odd_documents(spark)
    model = quality.train(docs, spark.createDataFrame(marks, "doc_id long, quality int"))
    assert {r["score"] for r in quality.score(docs, model).collect()} == {0.5}
    assert quality.keep_good(docs, model).count() == docs.count()


def test_a_rare_label_is_learned_from(spark):
    """A sample much smaller than the corpus still holds documents of a label that one in 200 has."""
    rows = [(i, "zq xj " * 40 if i % 200 == 0 else f"plain words of page {i} " * 10, int(i % 200 > 0)) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(docs.drop("quality"), docs.drop("text"), sample=200)
    kept = quality.keep_good(docs, model).groupBy("quality").count().collect()
    assert [(r["quality"], r["count"]) for r in kept] == [(1, 5970)]
