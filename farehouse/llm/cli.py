"""Turn raw documents into training data. Each command reads one dataset and writes another."""

import argparse
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from farehouse.llm import archives, chat, language_id, line_dedup, packing, pii
from farehouse.llm.embedding_dedup import embedding_components
from farehouse.llm.exact_dedup import drop_exact_duplicates
from farehouse.llm.mixing import mix_sources
from farehouse.llm.simhash import drop_near_duplicates
from farehouse.runtime import get_session
from farehouse.sources.files import write_parquet

# Options are passed to the operator as keyword arguments. Omitted options use its defaults.
_OPTIONS = {
    "--id-col": {"help": "the column of whole numbers that names a row"},
    "--text-col": {"help": "the column with the text"},
    "--lang-col": {"help": "the column with the known language, or null"},
    "--source-col": {"help": "the column with a document's source"},
    "--vector-col": {"help": "the column with the vector"},
    "--label-col": {"help": "compare only rows that agree in this column"},
    "--shingle-words": {"type": int, "help": "words in a shingle"},
    "--max-distance": {"type": int, "help": "bits in which near copies may differ"},
    "--min-cosine": {
        "type": float,
        "help": "the cosine from which vectors are near copies",
    },
    "--min-lines": {"type": int, "help": "the fewest lines in a chunk"},
    "--model": {"required": True, "help": "the output of fit-languages"},
    "--min-score": {"type": float, "help": "reject a document below this probability"},
    "--key-file": {
        "type": Path,
        "required": True,
        "help": "a local file with the secret key",
    },
    "--kinds": {"nargs": "+", "choices": pii.KINDS, "help": "replace only these"},
    "--weights": {"type": json.loads, "help": "JSON object of each source's share"},
    "--temperature": {
        "type": float,
        "help": "without weights: 1 keeps shares, more evens them",
    },
    "--epochs": {
        "type": float,
        "help": "the size of the result over that of the input",
    },
    "--seed": {"type": int, "help": "another seed gives other copies in another order"},
    "--tokenizer-file": {
        "required": True,
        "help": "a local file of the tokenizers library",
    },
    "--end-id": {"type": int, "required": True, "help": "the id after each document"},
    "--pad-id": {
        "type": int,
        "required": True,
        "help": "the id that fills a sequence up",
    },
    "--capacity": {"type": int, "required": True, "help": "tokens in a sequence"},
    "--turns-per-part": {
        "type": int,
        "help": "start a new example after this many turns",
    },
    "--min-revisit-bytes": {"type": int, "help": "store shorter payloads every time"},
}
_COLUMNS = ("--id-col", "--text-col")


def _line_dedup(docs: DataFrame, min_lines: int = 2, **columns: str) -> DataFrame:
    return line_dedup.remove_repeated_chunks(
        docs, line_dedup.LineChunker(min_lines), **columns
    )


def _fit_languages(docs: DataFrame, **columns: str) -> DataFrame:
    return language_id.fit_language_model(docs, **columns).to_frame(docs.sparkSession)


def _identify_languages(docs: DataFrame, model: str, **options) -> DataFrame:
    language_model = language_id.LanguageModel.from_frame(
        docs.sparkSession.read.parquet(model)
    )
    return language_id.identify_languages(docs, language_model, **options)


def _pseudonymize(docs: DataFrame, key_file: Path, **options) -> DataFrame:
    return pii.pseudonymize(docs, key_file.read_bytes(), **options)


def _pack(docs: DataFrame, pad_id: int, capacity: int, **options) -> DataFrame:
    packed_chunks = packing.pack_documents(docs, capacity=capacity, **options)
    return packing.assemble_sequences(packed_chunks, pad_id, capacity)


# Command name -> (description, operator applied to the source DataFrame, supported options).
_COMMANDS = {
    "exact-dedup": ("Keep one row of each text.", drop_exact_duplicates, _COLUMNS),
    "near-dedup": (
        "Keep one document of each group of near copies.",
        drop_near_duplicates,
        (*_COLUMNS, "--shingle-words", "--max-distance"),
    ),
    "embedding-dedup": (
        "Group near-duplicate vectors and mark the one to keep.",
        embedding_components,
        ("--id-col", "--vector-col", "--label-col", "--min-cosine"),
    ),
    "line-dedup": (
        "Cut runs of lines that came before.",
        _line_dedup,
        (*_COLUMNS, "--min-lines"),
    ),
    "fit-languages": (
        "Learn languages from labels.",
        _fit_languages,
        ("--text-col", "--lang-col"),
    ),
    "identify-languages": (
        "Add each document's language and its probability.",
        _identify_languages,
        ("--model", "--min-score", "--text-col"),
    ),
    "pseudonymize": (
        "Replace personal data by keyed pseudonyms.",
        _pseudonymize,
        ("--key-file", "--kinds", "--text-col"),
    ),
    "mix": (
        "Repeat and thin out sources to their target shares, and shuffle.",
        mix_sources,
        (*_COLUMNS, "--source-col", "--weights", "--temperature", "--epochs", "--seed"),
    ),
    "pack": (
        "Tokenize documents into padded training sequences.",
        _pack,
        (*_COLUMNS, "--tokenizer-file", "--end-id", "--pad-id", "--capacity"),
    ),
    "format-chats": (
        "Format conversations as training text with a loss mask.",
        chat.format_conversations,
        ("--turns-per-part",),
    ),
}
_CONVERT_COMMAND = "convert-arc"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farehouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, summary: str, options: Sequence[str], src_help: str, dst_help: str
    ) -> None:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("source", help=src_help)
        subparser.add_argument("destination", help=dst_help)
        for option in options:
            subparser.add_argument(
                option, default=argparse.SUPPRESS, **_OPTIONS[option]
            )

    for name, (summary, _, options) in _COMMANDS.items():
        add_command(
            name,
            summary,
            options,
            "Parquet dataset",
            "folder for the resulting Parquet dataset",
        )
    summary = "Convert ARC files to WARC files that store equal payloads once."
    add_command(
        _CONVERT_COMMAND,
        summary,
        ["--min-revisit-bytes"],
        "folder or glob of ARC files",
        "a new folder",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    command, source, destination = map(
        options.pop, ("command", "source", "destination")
    )
    spark = spark or get_session()
    if command == _CONVERT_COMMAND:
        manifest = archives.convert_arc_to_warc(spark, source, destination, **options)
        manifest.groupBy().sum().show()
    else:
        _, operator, _ = _COMMANDS[command]
        write_parquet(operator(spark.read.parquet(source), **options), destination)
