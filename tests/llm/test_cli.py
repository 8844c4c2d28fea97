"""End-to-end tests for every CLI command. All texts, keys and addresses are synthetic."""

import random

import pytest

from farehouse.llm.archives import read_warc
from farehouse.llm.cli import main
from farehouse.llm.queries import VOCABULARY
from farehouse.llm.tokens import tokenizer_file
from tests.llm.made_up import create_dataframe, generate_text


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a command and reads its output from ``tmp_path / command``."""

    def run_command(command: str, df, *options):
        source = str(tmp_path / f"{command}-input")
        destination = str(tmp_path / command)
        df.write.parquet(source)
        main([command, source, destination, *map(str, options)], spark)
        return spark.read.parquet(destination)

    return run_command


def test_document_pipeline_supports_custom_column_names(run, spark, tmp_path):
    bodies = ["a\nb", "a\nb", "A\nB", "from 192.0.2.1", "c\nd\n" * 9]
    docs_df = create_dataframe(
        spark, enumerate(bodies), "n long, body string"
    ).selectExpr("*", "'web' AS source")
    column_args = ("--id-col", "n", "--text-col", "body")
    (tmp_path / "key").write_text("a key for the tests")

    docs_df = run("near-dedup", run("exact-dedup", docs_df, *column_args), *column_args)
    docs_df = run("line-dedup", docs_df, *column_args)
    docs_df = run(
        "pseudonymize", docs_df, "--key-file", tmp_path / "key", *column_args[2:]
    )
    actual = sorted((row.n, row.body == bodies[row.n]) for row in docs_df.collect())
    assert actual == [(1, True), (3, False), (4, False)]

    mixed_df = run(
        "mix", docs_df, *column_args, "--weights", '{"web": 1}', "--epochs", 20
    )
    tokenizer_args = (
        "--tokenizer-file",
        tokenizer_file(VOCABULARY),
        "--end-id",
        1,
        "--pad-id",
        0,
    )
    sequences = run(
        "pack", mixed_df, *column_args, *tokenizer_args, "--capacity", 64
    ).collect()
    assert {len(row.token_ids) for row in sequences} == {4 * 64}
    assert sum(len(row.piece_lengths) for row in sequences) == mixed_df.count() > 30


def test_saved_model_identifies_language_of_new_documents(run, spark, tmp_path):
    rng = random.Random(0)
    labelled_rows = [
        (generate_text(rng, 40, language), language) for language in ["ka", "or"] * 10
    ]
    run(
        "fit-languages",
        create_dataframe(spark, labelled_rows, "text string, lang string"),
    )
    unlabelled_df = create_dataframe(spark, [(1, generate_text(rng, 20, "or"))])
    predictions_df = run(
        "identify-languages", unlabelled_df, "--model", tmp_path / "fit-languages"
    )
    assert predictions_df.select("lang_pred", "rejected").collect() == [("or", False)]


def test_embedding_dedup_and_format_chats_commands(run, spark):
    vectors_df = create_dataframe(
        spark, enumerate([[1.0, 0.0], [1.0, 1.0]]), "vec_id long, v array<float>"
    )
    actual_df = run(
        "embedding-dedup", vectors_df, "--vector-col", "v", "--min-cosine", 0.7
    )
    assert sorted(actual_df.collect()) == [(0, 1, 0, True), (1, 1, 0, False)]
    turns_df = create_dataframe(
        spark,
        [(1, 0, "user", "Hi")],
        "conv_id long, turn int, role string, text string",
    )
    assert run("format-chats", turns_df).first().text == "<s>[INST]Hi[/INST]"


def test_converts_arc_to_warc(spark, tmp_path):
    fields = b"192.0.2.1 19961104142103 text/plain"
    content = b"filedesc://a.arc %b 4\n1 0 \nftp://a.example/ %b 2\nhi\n" % (
        fields,
        fields,
    )
    (tmp_path / "a.arc").write_bytes(content)
    main(["convert-arc", str(tmp_path / "a.arc"), str(tmp_path / "new")], spark)
    assert (
        read_warc(spark, str(tmp_path / "new"))
        .filter("url IS NOT NULL")
        .first()
        .payload
        == b"hi"
    )
