"""The whole corpus pipeline on built documents."""

import random

import corpus_pipeline
from llm.rows import ODD_TEXTS


def english(chance, n):
    """Made-up English of ``n`` words."""
    words = "the of and a in that is was for it with as his on be at by had not are but from have they".split()
    return " ".join(chance.choices(words, k=n))


def test_pipeline_keeps_one_of_each_good_document(spark, tmp_path):
    chance = random.Random(9)
    good = [english(chance, chance.randint(60, 200)) for _ in range(120)]
    junk = ["".join(chance.choices("#$%&*|0123 ", k=300)) for _ in range(60)]
    near = good[0] + " x"
    texts = [*good, *junk, *good[:30], near, *ODD_TEXTS]
    # "prompt" and "row_number" are further columns whose names the stages use themselves.
    rows = [(k, text, "en", "web", len(text or ""), f"ask {k}", 7) for k, text in enumerate(texts)]
    rows += [rows[1], rows[1]]
    schema = "doc_id long, text string, lang string, source string, n_chars long, prompt string, row_number int"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k < 120), 0) for k in range(180)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and kept.exceptAll(docs).isEmpty()
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    whole = {r.doc_id for r in found if r.start == 0}
    assert whole & set(range(120)) and not whole & set(range(120, 180))
    # Of equal texts the largest id stays, of near ones the smallest that is left.
    assert not whole & set(range(1, 30)) and {180 + k for k in range(1, 30)} <= whole
    assert len(whole & {0, 180, 210}) == 1 and {*range(30, 120)} <= whole
    assert sum(r.length for r in found) == sum({r.doc_id: r.doc_tokens for r in found}.values())
