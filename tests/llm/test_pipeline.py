import os

import corpus_pipeline
from kluster.workdir import materialize, new_folder


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    def prose(name, n=60):
        return " ".join(f"{name}{i}" for i in range(n))

    lines = "\n".join(prose(f"line{i}x", 9) for i in range(4))
    passage = prose("exam", 30)
    rows = {
        1: prose("clean"),
        2: "too short",
        3: f"{prose('first')}\n{lines}",
        4: f"{prose('second')}\n{lines}",
        5: prose("copy") + " end",
        6: prose("copy"),
        7: f"{prose('leak')} {passage} {prose('more')}",
        8: None,
        9: "again and again " * 40,
    }
    documents = [(i, t, "en", "host", len(t or "")) for i, t in rows.items()]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(documents, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = materialize(stage(spark, docs, str(tmp_path)), new_folder(spark, name))
        kept.append(sorted(r.doc_id for r in docs.collect()))
        if name == "line_dedup":
            assert docs.where("doc_id = 4").first().text == prose("second")
        if name != "tokens":
            assert docs.columns == columns
    assert kept == [[1, 3, 4, 5, 6, 7], [1, 3, 4, 5, 6, 7], [1, 3, 4, 5, 7], [1, 3, 4, 5], [1, 3, 4, 5]]
    assert all(r.n_tokens == len(r.token_ids) > 0 for r in docs.collect())
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 4
    assert os.environ["TOKENIZER_DIR"]


def test_last_stage_decodes_its_tokens_to_the_text(spark):
    texts = {1: "plain words", 2: "é 😀\n\ttabs  and spaces "}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = corpus_pipeline.encode_tokens(spark, docs, "").collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in got} == texts
