"""CLI for the corpus operators. Each command reads one path and writes a new one, so commands can be chained."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ledgerloom.llm.classifier import Classifier, TrainingConfig, fit
from ledgerloom.llm.collocations import CollocationConfig, mine_collocations
from ledgerloom.llm.exact_dedup import drop_exact_duplicates
from ledgerloom.llm.jaccard.join import drop_near_duplicates
from ledgerloom.llm.jaccard.sketches import Similarity
from ledgerloom.llm.licenses.scan import scan_licenses
from ledgerloom.llm.line_dedup import (
    LineIndex,
    LineDedupRule,
    start_line_dedup_stream,
    remove_repeated_lines,
)
from ledgerloom.llm.mixing import (
    MixConfig,
    named_weights,
    plan_mix,
    shard_from_file_name,
)
from ledgerloom.llm.negatives.mining import MiningConfig, mine_hard_negatives
from ledgerloom.llm.packing import assemble_sequences, pack_pieces
from ledgerloom.llm.quality_rules import keep_passing
from ledgerloom.llm.queries import SEQUENCE_TOKENS
from ledgerloom.llm.staging import materialize
from ledgerloom.llm.text import ascii_lower
from ledgerloom.llm.token_counts import LengthHistogram
from ledgerloom.llm.tokenizer import Vocabulary
from ledgerloom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls_by_rule_list
from ledgerloom.llm.warc.read import read_records, resolve_revisits
from ledgerloom.llm.warc.write import write_archives
from ledgerloom.session import build_session
from ledgerloom.sources.files import FileSystemClient
from ledgerloom.streaming.runner import TriggerConfig, checkpoint_path

Arguments = argparse.Namespace


def archive(arguments: Arguments) -> None:
    """Write pages to WARC archives, storing every distinct payload once."""
    print(f"records: {write_archives(_read_source(arguments), arguments.output)}")


def extract(arguments: Arguments) -> DataFrame:
    """Read WARC archives into a table of captures, resolving revisit records to their original payload."""
    return resolve_revisits(
        read_records(build_session(), arguments.source, strict=not arguments.salvage),
        "payload",
    )


def filter_urls(arguments: Arguments) -> DataFrame:
    """Keep the pages whose URL the rules allow."""
    with arguments.rules.open(encoding="utf-8") as rules_file:
        rules = (
            UrlRule.parse(line)
            for line in map(str.strip, rules_file)
            if line and not line.startswith("#")
        )
        return classify_urls_by_rule_list(
            _read_source(arguments), rules, arguments.default
        ).filter(col("verdict") == ALLOW)


def filter_quality(arguments: Arguments) -> DataFrame:
    """Keep the documents that pass the quality rules for prose."""
    return keep_passing(_read_source(arguments))


def train(arguments: Arguments) -> None:
    """Train a classifier on labelled documents and save it to a file."""
    labels = (
        build_session()
        .read.parquet(arguments.labels)
        .select("doc_id", col(arguments.column).alias("label"))
    )
    model = fit(
        _read_source(arguments),
        labels,
        TrainingConfig(max_examples=arguments.max_examples),
    )
    model.save(build_session(), arguments.output)


def score(arguments: Arguments) -> DataFrame:
    """Predict class probabilities for each document with a saved classifier."""
    return Classifier.load(build_session(), arguments.model).score(
        _read_source(arguments)
    )


def licenses(arguments: Arguments) -> DataFrame:
    """Detect each document's licence notices and tags, and rate how permissive they are."""
    return scan_licenses(_read_source(arguments))


def drop_copies(arguments: Arguments) -> DataFrame:
    """Drop exact duplicates, keeping one document per distinct text."""
    return drop_exact_duplicates(
        _read_source(arguments),
        ascii_lower("text") if arguments.ignore_case else "text",
    )


def drop_near_copies(arguments: Arguments) -> DataFrame:
    """Drop near-duplicates, keeping one document per cluster of similar texts."""
    return drop_near_duplicates(
        _read_source(arguments), Similarity(arguments.shingle_words, arguments.percent)
    )


def drop_lines(arguments: Arguments) -> DataFrame:
    """Deduplicate lines that occur in many documents, keeping each line in only one of them."""
    docs = _read_source(arguments)
    rule = LineDedupRule(arguments.min_length, arguments.min_documents)
    if not arguments.index:
        return remove_repeated_lines(docs, rule)
    index = LineIndex(build_session(), arguments.index, rule)
    batch_id = FileSystemClient(index.spark).qualified(arguments.source)
    index.add(docs, batch_id)
    return index.clean(docs, batch_id)


def follow_lines(arguments: Arguments) -> None:
    """Run drop-lines as a stream over files arriving in a directory. Rerun with the same output to resume."""
    rule = LineDedupRule(arguments.min_length, arguments.min_documents)
    trigger = TriggerConfig(arguments.interval)
    reader = (
        build_session()
        .readStream.schema(_read_source(arguments).schema)
        .options(**trigger.limits)
    )
    start_line_dedup_stream(
        reader.parquet(arguments.source),
        arguments.index,
        arguments.output,
        rule,
        trigger,
    ).awaitTermination()


def collocations(arguments: Arguments) -> DataFrame:
    """Find the highest-scoring collocations for each language."""
    config = CollocationConfig(
        max_words=arguments.max_words, min_count=arguments.min_count, top=arguments.top
    )
    return mine_collocations(_read_source(arguments), config)


def hard_negatives(arguments: Arguments) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets, where the negative scores almost as high as the positive."""
    config = MiningConfig(arguments.positives, arguments.negatives, *arguments.percent)
    return mine_hard_negatives(_read_source(arguments), expr(arguments.anchors), config)


def mix(arguments: Arguments) -> DataFrame:
    """Sample the sources by target weight into shuffled shards."""
    weights = named_weights(dict(arguments.weight), arguments.default_weight)
    return plan_mix(
        _read_source(arguments),
        MixConfig(weights, arguments.scale, arguments.max_epochs, arguments.seed),
    ).rows()


def count_tokens(arguments: Arguments) -> DataFrame:
    """Count documents by token length and report how much a context limit of each length would retain."""
    return LengthHistogram.of(
        _read_source(arguments), _load_vocabulary(arguments)
    ).profile()


def pack(arguments: Arguments) -> DataFrame:
    """Tokenize the documents and pack similar ones into training sequences."""
    shard = shard_from_file_name() if arguments.by_shard else None
    pieces = pack_pieces(
        _read_source(arguments), _load_vocabulary(arguments), arguments.capacity, shard
    )
    return assemble_sequences(pieces, arguments.capacity, arguments.pad_id)


def weight(text: str) -> tuple[str, float]:
    """Parse a `SOURCE=WEIGHT` option such as `books=3`."""
    source, value = text.rsplit("=", 1)
    return source, float(value)


def _read_source(arguments: Arguments) -> DataFrame:
    return build_session().read.parquet(arguments.source)


def _load_vocabulary(arguments: Arguments) -> Vocabulary:
    return Vocabulary(
        arguments.vocabulary.read_text("utf-8"), arguments.end_id, arguments.by_word
    )


def _build_parser() -> argparse.ArgumentParser:
    path_options, token_options, line_options = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    path_options.add_argument(
        "source",
        help="Parquet table of documents, pages or embeddings; for extract, the archives",
    )
    path_options.add_argument(
        "output", help="path for the result, which must not exist yet"
    )
    token_options.add_argument(
        "--vocabulary", type=Path, required=True, help="file of the tokenizers library"
    )
    token_options.add_argument(
        "--end-id", type=int, help="id that closes every document"
    )
    token_options.add_argument(
        "--by-word",
        action="store_true",
        help="faster, for vocabularies that mark word ends",
    )
    line_options.add_argument(
        "--min-length",
        type=int,
        default=LineDedupRule.min_length,
        help="shorter lines always stay",
    )
    line_options.add_argument(
        "--min-documents",
        type=int,
        default=LineDedupRule.min_documents,
        help="rarer lines always stay",
    )

    parser = argparse.ArgumentParser(prog="ledgerloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[Arguments], DataFrame | None],
        *parents: argparse.ArgumentParser,
    ):
        subparser = subparsers.add_parser(
            name,
            parents=[path_options, *parents],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("archive", archive)
    add_command("extract", extract).add_argument(
        "--salvage", action="store_true", help="read up to any damage in a file"
    )
    url_parser = add_command("filter-urls", filter_urls)
    url_parser.add_argument(
        "--rules",
        type=Path,
        required=True,
        help='file of lines such as "block example.org/ads/"',
    )
    url_parser.add_argument(
        "--default",
        choices=(ALLOW, BLOCK),
        default=ALLOW,
        help="verdict where no rule fits",
    )
    add_command("filter-quality", filter_quality)
    train_parser = add_command("train", train)
    train_parser.add_argument(
        "--labels",
        required=True,
        help="Parquet table with a doc_id and a label of 0 or 1",
    )
    train_parser.add_argument("--column", default="quality", help="the label's column")
    train_parser.add_argument(
        "--max-examples",
        type=int,
        default=TrainingConfig.max_examples,
        help="most texts to learn from",
    )
    add_command("score", score).add_argument(
        "--model", required=True, help="file that train wrote"
    )
    add_command("scan-licenses", licenses)
    add_command("drop-copies", drop_copies).add_argument(
        "--ignore-case", action="store_true", help="of A-Z only"
    )
    near_dedup_parser = add_command("drop-near-copies", drop_near_copies)
    near_dedup_parser.add_argument(
        "--shingle-words", type=int, default=Similarity.shingle_words
    )
    near_dedup_parser.add_argument(
        "--percent",
        type=int,
        default=Similarity.percent,
        help="least Jaccard similarity",
    )
    index_help = "folder with the lines of earlier sources, to which this one is added"
    add_command("drop-lines", drop_lines, line_options).add_argument(
        "--index", help=index_help
    )
    stream_parser = add_command("follow-lines", follow_lines, line_options)
    stream_parser.add_argument("--index", required=True, help=index_help)
    stream_parser.add_argument(
        "--interval",
        help='keep running and look for files this often, such as "10 minutes"',
    )
    phrases_parser = add_command("mine-phrases", collocations)
    phrases_parser.add_argument(
        "--max-words", type=int, default=CollocationConfig.max_words
    )
    phrases_parser.add_argument(
        "--min-count", type=int, default=CollocationConfig.min_count
    )
    phrases_parser.add_argument(
        "--top", type=int, default=CollocationConfig.top, help="phrases per language"
    )
    negatives_parser = add_command("mine-negatives", hard_negatives)
    negatives_parser.add_argument(
        "--anchors",
        required=True,
        help='condition that picks them, such as "vec_id < 1000"',
    )
    negatives_parser.add_argument(
        "--positives", type=int, default=MiningConfig.positives, help="per anchor"
    )
    negatives_parser.add_argument(
        "--negatives", type=int, default=MiningConfig.negatives, help="per positive"
    )
    percent_range = (MiningConfig.low_percent, MiningConfig.high_percent)
    negatives_parser.add_argument(
        "--percent",
        type=int,
        nargs=2,
        default=percent_range,
        help="least and most of a positive's score",
    )
    mix_parser = add_command("mix", mix)
    mix_parser.add_argument(
        "--weight", type=weight, action="append", default=[], metavar="SOURCE=WEIGHT"
    )
    mix_parser.add_argument(
        "--default-weight",
        type=float,
        default=1,
        help="weight of every source that is not named",
    )
    mix_parser.add_argument(
        "--scale",
        type=float,
        default=MixConfig.scale,
        help="words of the mix per word of the corpus",
    )
    mix_parser.add_argument(
        "--max-epochs",
        type=float,
        default=MixConfig.max_epochs,
        help="most passes over a source",
    )
    mix_parser.add_argument("--seed", type=int, default=MixConfig.seed)
    add_command("count-tokens", count_tokens, token_options)
    pack_parser = add_command("pack", pack, token_options)
    pack_parser.add_argument(
        "--capacity", type=int, default=SEQUENCE_TOKENS, help="tokens per sequence"
    )
    pack_parser.add_argument("--pad-id", type=int, default=0)
    pack_parser.add_argument(
        "--by-shard",
        action="store_true",
        help="pack each shard that mix wrote on its own",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected subcommand and write the DataFrame it returns, if any."""
    arguments = _build_parser().parse_args(argv)
    fs = FileSystemClient(build_session())
    is_resuming = arguments.run is follow_lines and fs.exists(
        checkpoint_path(arguments.output)
    )
    # Fail fast: most operators run eagerly, so the write might not detect an existing output until hours later.
    if fs.exists(arguments.output) and not is_resuming:
        raise SystemExit(f"ledgerloom.llm: {arguments.output} exists already")
    if (result := arguments.run(arguments)) is not None:
        materialize(result, arguments.output)
