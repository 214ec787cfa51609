"""The stages of the corpus pipeline, one by one and in a row, over small
tables with nulls, empty texts and copies.  All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = ("doc_id bigint, text string, lang string, source string, "
           "n_chars bigint")
STAGES = dict(corpus_pipeline.STAGES)
FOOTER = "Read more of our harbour stories in the archive"


def prose(seed):
    """A text of ten lines that shares hardly any wording with others."""
    draw = random.Random(seed)

    def word(i):
        return draw.choice(["the", "of", "and", "in"]) if i % 4 == 0 else \
            "".join(draw.choice("bdfklmnrst") + draw.choice("aeiou")
                    for _ in range(draw.randint(2, 4)))

    return "\n".join(" ".join(map(word, range(12))) for _ in range(10))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(i) + "\n" + FOOTER for i in range(12)]
    texts += [texts[3], None, "", " \n ", "$$ ## " * 40, "x" * 30_000]
    return spark.createDataFrame(
        [(i, t, None, f"s{i % 2}" if i % 5 else None,
          None if t is None else len(t)) for i, t in enumerate(texts)],
        COLUMNS).cache()


@pytest.mark.parametrize("name", STAGES)
def test_stages_take_nulls_and_empty_tables(spark, docs, name):
    stage = STAGES[name]
    kept = stage(spark, docs, "")
    assert kept.count() > 0
    assert stage(spark, docs.where("false"), "").count() == 0
    if name != "packing":
        assert kept.columns == docs.columns
        assert kept.join(docs, "doc_id", "left_anti").isEmpty()


def test_decisions_take_effect(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect()}

    def after(name):
        return sorted((r.doc_id, r.text) for r in STAGES[name](
            spark, docs.where("text <> ''"), "").collect())

    assert [i for i, _ in after("quality rules")] == list(range(13))
    without = dict(after("line dedup"))
    assert without[0] == texts[0].removesuffix("\n" + FOOTER)
    assert without[17] == texts[17]
    copies = [i for i, _ in after("near copies")]
    assert 3 in copies and 12 not in copies and 0 in copies
    # A mixed document may come twice but is never cut.
    assert all(text == texts[i] for i, text in after("source mix"))


def test_all_stages_in_a_row(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    whole = packed.groupBy("doc_id").agg(
        F.sum("length").alias("n"), F.sum("doc_tokens").alias("all"),
        F.min("start").alias("first"), F.collect_set("doc_tokens")
        .alias("sizes")).collect()
    ids = {r.doc_id for r in whole}
    assert ids <= set(range(12)) and len(ids) > 6
    # Every pass over a document holds all of its tokens.
    assert all(r.first == 0 and len(r.sizes) == 1 and r.n % r.sizes[0] == 0
               for r in whole)
