"""Which documents stay in each stage of the corpus pipeline, on a small made-up corpus."""

from __future__ import annotations

import os
import random

import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from changeflow.session import new_run_dir


def test_each_stage_keeps_what_it_should(spark):
    rng = random.Random(8)
    words = {"en": "the cat sat with his old hat on a mat and that was that".split(), "de": "der hund und die katze im haus schlafen ein wenig".split()}

    def text(lang: str) -> str:
        return " ".join(rng.choice(words[lang]) + rng.choice(["", rng.choice("aeiou"), "s"]) for _ in range(60))

    alone = {i: text("en" if i % 2 else "de") for i in range(40)}
    docs = alone | {100 + i: alone[i].upper() for i in range(5)} | {200 + i: alone[i] + " end" for i in range(5, 9)}
    docs |= {300: None, 301: "", 302: "1234 !!", 303: "語" * 50}
    rows = [(i, t, ("en" if i % 2 else "de") if i < 300 else None, "ab"[i % 2], len(t or "")) for i, t in docs.items()]
    folder = new_run_dir(spark, "test_pipeline")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")

    documents = stage_input = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, stage_input, folder).write.parquet(f"{folder}/{name}")
        stage_input = spark.read.parquet(f"{folder}/{name}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert stage_input.columns == documents.columns
        left.append({r.doc_id for r in stage_input.select("doc_id").collect()})
    assert left[0] == {i for i in docs if i < 300}
    assert left[1] == left[0] - set(range(5))  # the copy with the largest id stays
    assert left[2] == left[1] - {200 + i for i in range(5, 9)}  # of near copies, the one with the smallest id
    assert left[3] <= left[2] and len(left[3]) > len(left[2]) // 2
    assert left[4] == left[3]

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    result = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in result} == left[4]
    assert all(r.tokens == library.encode(docs[r.doc_id]) and r.n_tokens == len(r.tokens) for r in result)
    taken = spark.read.parquet(f"{folder}/source_mix").groupBy("source").agg(F.count(F.lit(1))).count()
    assert taken == 2
