"""Each stage of the corpus pipeline on rows with missing and shared ids. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(2)
STOCK = ["".join(RNG.choice("abcdefghiklmnoprstuvwz") for _ in range(RNG.randrange(2, 9))) for _ in range(900)]


def prose(words):
    return " ".join(RNG.choice(STOCK) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t) if t is not None else None) for i, t in rows], SCHEMA).coalesce(1)


def kept(df):
    return sorted(((r.doc_id, r.text, r.n_chars) for r in df.collect()), key=str)


def test_near_duplicates_with_missing_and_shared_ids(spark):
    a, b, c = prose(80), prose(80), prose(80)
    docs = table(spark, [(None, a), (None, b), (1, a), (2, c), (2, b + " end"), (3, None), (4, None)])
    result = pipeline.drop_near_duplicates(spark, docs, "")
    assert result.columns == docs.columns
    assert kept(result.filter("text is not null")) == sorted([(None, a, len(a)), (None, b, len(b)), (2, c, len(c))], key=str)


def test_repeated_text_keeps_rows_without_id(spark):
    a, b, shared = prose(60), prose(60), prose(40)
    rows = [(None, a), (5, b), (5, shared), (6, a[:30] + " " + shared), (7, None), (8, ""), (None, shared)]
    result = kept(pipeline.cut_repeated_text(spark, table(spark, rows), ""))
    assert [r for r in result if r[0] in (5, 7, 8)] == sorted([(5, b, len(b)), (5, shared, len(shared)), (7, None, None), (8, "", 0)], key=str)
    assert (None, a, len(a)) in result and len(result) == 6
    assert [r[1] for r in result if r[0] == 6] == [a[:30] + " "]


def test_decontamination_keeps_clean_rows(spark, tmp_path):
    item, clean = prose(30), prose(100)
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = table(spark, [(None, clean), (1, "see " + item), (1, clean), (2, None)])
    assert kept(pipeline.drop_contaminated(spark, docs, str(tmp_path))) == kept(table(spark, [(None, clean), (1, clean), (2, None)]))


def test_language_stage_drops_texts_without_letters(spark):
    docs = table(spark, [(i, prose(50)) for i in range(40)] + [(None, prose(50)), (50, "12 34"), (51, None)])
    ids = {r[0] for r in kept(pipeline.keep_known_languages(spark, docs, ""))}
    assert None in ids and ids & {50, 51} == set() and len(ids) > 35


def test_packing_stage_covers_every_row(spark):
    docs = table(spark, [(None, "one two"), (1, "three"), (1, "four"), (2, None)])
    assert pipeline.pack(spark, docs, "").count() == 4


@pytest.mark.parametrize("stage", [f for n, f in pipeline.STAGES if n != "decontamination"])
def test_stages_accept_an_empty_table(spark, stage):
    assert stage(spark, table(spark, []), "").collect() == []
