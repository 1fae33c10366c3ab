import random

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpora import collect_by_doc_id, generate_prose, words
from tradeloom.llm.queries import PIECE_MODEL, get_tokenizer_path

SCHEMA = "doc_id long, text string, lang string, n_chars long, kept string, row string"


def write_data_dir(spark, data_dir, rows, benchmark_text):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return data_dir


def test_pipeline_applies_every_stage(spark, output):
    rng = random.Random(14)
    footer = generate_prose(rng, 1)
    benchmark_text = generate_prose(rng, 1)
    long_line = generate_prose(rng, 1, 200)
    texts = {doc_id: generate_prose(rng) for doc_id in range(30)} | {
        30: long_line,
        31: f"{generate_prose(rng)}\n{footer}",
    }
    input_texts = texts | {
        32: f"{texts[0][::-1].replace('.', 'a').replace(chr(10), '. ')} the of and in.\n{footer}",
        40: long_line + " More.",
        41: f"{generate_prose(rng)} {benchmark_text}",
        42: " | ".join(words(rng, 60)).upper(),
        43: None,
        44: "",
        45: texts[7],
        46: texts[7],
    }
    texts[32] = input_texts[32].removesuffix(f"\n{footer}")
    rows = [
        (doc_id, text, None, None, "mine", "mine")
        for doc_id, text in [*input_texts.items(), (5, texts[5])]
    ]

    result = corpus_pipeline.run(
        spark, write_data_dir(spark, output, rows, benchmark_text)
    ).collect()

    model = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    assert sorted((row.doc_id, model.decode(row.ids)) for row in result) == sorted(
        texts.items()
    )
    assert all(row.lossless for row in result)


def test_line_dedup_updates_only_affected_rows(spark):
    rows = [
        (1, "A shared line", "en", 99, "a", "b"),
        (2, "é\nA shared line", None, 15, "c", "d"),
        (3, *[None] * 5),
    ]
    deduped_df = corpus_pipeline.deduplicate_lines(
        spark, spark.createDataFrame(rows, SCHEMA), ""
    )
    assert collect_by_doc_id(deduped_df, *deduped_df.columns[1:]) == [
        rows[0][1:],
        ("é", None, 1, "c", "d"),
        rows[2][1:],
    ]


def test_line_dedup_drops_only_documents_that_become_blank(spark, table):
    texts = [
        "A shared line",
        "A shared line",
        " \na SHARED line\n\t",
        "A shared line\nok",
        "",
        " \n",
        None,
    ]
    deduped_df = corpus_pipeline.deduplicate_lines(spark, table(texts), "")
    assert collect_by_doc_id(deduped_df, "doc_id", "text") == [
        (0, texts[0]),
        (3, "ok"),
        (4, ""),
        (5, " \n"),
        (6, None),
    ]


def test_tokenize_flags_lossy_round_trips(spark, table):
    texts = ["Plain text, é and 😀", "The marker ▁ comes back as a space", "", None]
    assert collect_by_doc_id(
        corpus_pipeline.tokenize(spark, table(texts), ""), "lossless"
    ) == [True, False, True, True]


def test_all_but_last_stage_preserve_schema_on_empty_input(spark, output):
    docs_df = spark.read.parquet(
        f"{write_data_dir(spark, output, [], None)}/documents.parquet"
    )
    *filtered_dfs, encoded_df = (
        stage(spark, docs_df, output) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs_df.dtypes and df.isEmpty() for df in filtered_dfs)
    assert (
        encoded_df.columns == ["doc_id", "ids", "n_tokens", "lossless"]
        and encoded_df.isEmpty()
    )
