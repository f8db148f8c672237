"""Store a tokenized corpus as grammar-compressed shard files that support random access.

Each task tokenizes a range of document ids, compresses its shards with Re-Pair and writes them
directly. Sorted by name, the files contain the documents in ascending id order. A Parquet manifest
alongside them records each shard's start offset in the global token stream.

A shard file consists of a header with the array sizes, followed by these little-endian arrays:

======================  ===========================================================
document ids            int64; the first ``n_null_ids`` entries represent nulls
document ends           int64, the token offset of the end of each document
alphabet                uint32, the token id of each terminal symbol
expansion lengths       uint32, the number of tokens each rule expands to
seek index (``marks``)  int64, the token offset of every ``INDEX_INTERVAL``-th symbol
rules, then sequence    2-byte symbols, or 4-byte if the alphabet is large
======================  ===========================================================
"""

import struct
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotledger.llm.arrays import (
    to_list_array,
    buffers_to_strings,
    list_sizes,
    counts_to_offsets,
    slice_by_size,
    row_sums,
)
from lotledger.llm.repair import Grammar, compress, expand_symbols, choose_symbol_dtype
from lotledger.llm.tasks import (
    StringMemoizer,
    id_as_bigint,
    parse_column_names,
    cache_per_worker,
    slice_batches,
    text_of,
)
from lotledger.llm.words import split_words
from lotledger.operators.numbering import with_running_totals
from lotledger.operators.partitions import get_parallelism
from lotledger.sources.stored import VersionedFolder
from lotledger.sources.task_files import OutputFile, open_file, write_from_tasks

MAGIC = b"REPAIR01"
# Magic bytes, then the counts of documents, null document ids, terminals, rules and symbols.
HEADER = "<8s5Q"
INDEX_INTERVAL = 1024
SHARD_TOKENS = 2**21
MANIFEST = "manifest"

_SHARD_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_TEXT_BATCH_BYTES = 4 * 2**20
_TOKEN_BATCH_SIZE = 2**20
_WORD_BATCH_SIZE = 256
_SHARDS_PER_TASK = 16


def write_token_shards(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_token_id: int,
    by_word: bool = False,
    shard_tokens: int = SHARD_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize the documents, overwrite the shards at ``path`` and return their manifest.

    Each text is encoded in full with the ``tokenizers`` file, and ``eos_token_id`` is appended. A
    shard is closed after the batch that brings it to ``shard_tokens``, so no document is split.

    With ``by_word``, each distinct word is encoded once, which is several times faster. The ids are
    identical if the tokenizer splits on whitespace and drops it; otherwise ValueError is raised.

    Null text is treated as empty. Null ids sort first, and rows with duplicate ids are all written,
    ordered by a hash of their text. Empty input produces no shards and an empty manifest.
    """
    spark = docs_df.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    if by_word and not _ignores_whitespace(Tokenizer.from_str(tokenizer_json)):
        raise ValueError(
            "This tokenizer encodes white space, so it can't be applied by word"
        )
    get_encoder = cache_per_worker(
        spark, partial(_BatchEncoder, by_word=by_word), tokenizer_json
    )
    versioned_folder = VersionedFolder(spark, path)
    folder = versioned_folder.draft()

    def tokenize_into_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[tuple]]:
        buffer, n_tokens = [], 0
        for batch in slice_batches(
            batches, "text", min(_TEXT_BATCH_BYTES, shard_tokens)
        ):
            token_ids, sizes = get_encoder().encode(batch["text"].fill_null(""))
            buffer.append(
                (
                    batch["id"],
                    sizes + 1,
                    np.insert(token_ids, np.cumsum(sizes), eos_token_id),
                )
            )
            n_tokens += len(token_ids) + len(sizes)
            if n_tokens >= shard_tokens:
                yield buffer
                buffer, n_tokens = [], 0
        if buffer:
            yield buffer

    def build_shard_files(batches: Iterator[pa.RecordBatch]) -> Iterator[OutputFile]:
        for shard_batches in tokenize_into_shards(batches):
            doc_ids, sizes, token_ids = zip(*shard_batches)
            doc_ids = pa.concat_arrays(doc_ids)
            token_ids = np.concatenate(token_ids)
            id_range = {
                "first_doc_id": doc_ids[0].as_py(),
                "last_doc_id": doc_ids[-1].as_py(),
            }
            counts = {"n_docs": len(doc_ids), "n_tokens": len(token_ids)}
            yield [
                serialize_shard(doc_ids, np.concatenate(sizes), token_ids)
            ], id_range | counts

    texts_df = docs_df.select(
        id_as_bigint(id_col).alias("id"), text_of(text_col).alias("text")
    )
    sort_keys = ["id", F.xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards_df = write_from_tasks(
        sorted_df, folder, ".repair", build_shard_files, _SHARD_SCHEMA
    )
    totals_df = with_running_totals(shards_df, ["file"], ["n_tokens"])
    start = F.col("running_n_tokens") - F.col("n_tokens")
    totals_df.select(*shards_df.columns, start.alias("start")).write.parquet(
        f"{folder}/{MANIFEST}"
    )
    versioned_folder.publish(folder)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard with its ``path``, document id range, counts and ``start``."""
    folder = VersionedFolder(spark, path).latest()
    manifest_df = spark.read.schema(f"{_SHARD_SCHEMA}, start bigint").parquet(
        f"{folder}/{MANIFEST}"
    )
    return manifest_df.select(
        F.concat(F.lit(f"{folder}/"), "file").alias("path"), "*"
    ).drop("file")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards as ``(doc_id, start, n_tokens, ids)``. ``ids`` are little-endian uint32."""

    def read_shard(shard: ShardReader, shard_start: int) -> Iterator[list]:
        for doc_slice in slice_by_size(np.diff(shard.bounds), _TOKEN_BATCH_SIZE):
            bounds = shard.bounds[doc_slice.start : doc_slice.stop + 1]
            token_ids = buffers_to_strings(
                shard.read(bounds[0], bounds[-1]), 4 * (bounds - bounds[0]), "binary"
            )
            yield [
                shard.doc_ids[doc_slice],
                shard_start + bounds[:-1],
                np.diff(bounds),
                token_ids,
            ]

    return _map_shards(read_manifest(spark, path), _DOCUMENT_SCHEMA, read_shard)


def read_tokens(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read a range of the global token stream as one ``(start, ids)`` row per overlapping shard."""

    def read_shard(shard: ShardReader, shard_start: int) -> Iterator[list]:
        token_ids = shard.read(max(start - shard_start, 0), stop - shard_start)
        yield [[max(start, shard_start)], [token_ids.tobytes()]]

    shard_end = F.col("start") + F.col("n_tokens")
    overlaps = F.greatest("start", F.lit(start)) < F.least(shard_end, F.lit(stop))
    return _map_shards(
        read_manifest(spark, path).filter(overlaps),
        "start bigint, ids binary",
        read_shard,
    )


def serialize_shard(
    doc_ids: pa.Array, doc_lengths: np.ndarray, token_ids: np.ndarray
) -> bytes:
    """Compress tokenized documents into the shard file format. Null document ids must be first."""
    (alphabet, rules, lengths), sequence = compress(token_ids)
    tokens_per_block = np.add.reduceat(
        lengths[sequence], np.arange(0, len(sequence), INDEX_INTERVAL)
    )
    arrays = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        np.cumsum(doc_lengths).astype("<i8"),
        alphabet.astype("<u4"),
        lengths[len(alphabet) :].astype("<u4"),
        counts_to_offsets(tokens_per_block)[:-1].astype("<i8"),
        rules,
        sequence,
    ]
    counts = len(doc_ids), doc_ids.null_count, len(alphabet), len(rules), len(sequence)
    return b"".join(
        [struct.pack(HEADER, MAGIC, *counts), *(array.tobytes() for array in arrays)]
    )


class ShardReader:
    """Random-access shard reader that loads tables eagerly and the symbol sequence on demand."""

    def __init__(self, file: pa.NativeFile):
        header = file.read(struct.calcsize(HEADER))
        if len(header) < struct.calcsize(HEADER) or not header.startswith(MAGIC):
            raise ValueError("This is no token shard")
        _, n_docs, n_null_ids, n_terminals, n_rules, n_symbols = struct.unpack(
            HEADER, header
        )
        self.file = file
        self.kind = choose_symbol_dtype(n_terminals)

        def read_array(dtype: np.dtype | str, count: int) -> np.ndarray:
            return np.frombuffer(
                file.read(count * np.dtype(dtype).itemsize), dtype, count
            )

        self.doc_ids = pa.array(
            read_array("<i8", n_docs), mask=np.arange(n_docs) < n_null_ids
        )
        self.bounds = np.insert(read_array("<i8", n_docs), 0, 0)
        alphabet = read_array("<u4", n_terminals)
        lengths = np.concatenate(
            [np.ones(n_terminals, np.uint32), read_array("<u4", n_rules)]
        )
        self.marks = read_array("<i8", -(-n_symbols // INDEX_INTERVAL))
        self.grammar = Grammar(
            alphabet, read_array(self.kind, 2 * n_rules).reshape(-1, 2), lengths
        )
        self.sequence_at = file.tell()
        if file.size() != self.sequence_at + n_symbols * self.kind.itemsize:
            raise ValueError("The token shard is not as long as its header says")

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only the symbols that cover them."""
        start_block = np.searchsorted(self.marks, start, "right") - 1
        stop_block = max(np.searchsorted(self.marks, stop), start_block)
        block_bytes = INDEX_INTERVAL * self.kind.itemsize
        data = self.file.read_at(
            (stop_block - start_block) * block_bytes,
            self.sequence_at + start_block * block_bytes,
        )
        symbols = np.frombuffer(data, self.kind)
        offsets = self.marks[start_block] + counts_to_offsets(
            self.grammar.lengths[symbols]
        )
        lo = np.searchsorted(offsets, start, "right") - 1
        hi = np.searchsorted(offsets, stop)
        return expand_symbols(self.grammar, symbols[lo:hi])[
            start - offsets[lo] : stop - offsets[lo]
        ]


class _BatchEncoder:
    """Encodes a batch of texts into a flat array of token ids and a token count per text."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = StringMemoizer(self._encode_words) if by_word else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.words:
            words, word_counts = split_words(texts)
            id_lists = self.words(words)
            return id_lists.flatten().to_numpy(), row_sums(
                list_sizes(id_lists), word_counts
            )
        encode = partial(self.tokenizer.encode, add_special_tokens=False)
        id_lists = pa.array(
            [encode(text).ids for text in texts.to_pylist()], pa.list_(pa.uint32())
        )
        return id_lists.flatten().to_numpy(), list_sizes(id_lists)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        token_ids, sizes = [], [np.zeros(0, np.int64)]
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids.append(encoding.ids)
            sizes.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return to_list_array(
            np.fromiter(chain.from_iterable(token_ids), np.uint32),
            np.concatenate(sizes),
        )


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    sample = " Two  words,\tthen\n\n3 more\x0b'lines'\x0c.\r\n"
    text_encoding = tokenizer.encode(sample, add_special_tokens=False)
    word_encoding = tokenizer.encode(
        sample.split(), is_pretokenized=True, add_special_tokens=False
    )
    return text_encoding.ids == word_encoding.ids


def _map_shards(
    manifest_df: DataFrame,
    schema: str,
    read_shard: Callable[[ShardReader, int], Iterator[list]],
) -> DataFrame:
    """Build a DataFrame from the column lists ``read_shard(shard, start)`` yields per shard."""
    column_names = parse_column_names(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(entry["path"]) as file:
                for columns in read_shard(ShardReader(file), entry["start"]):
                    yield pa.record_batch(columns, column_names)

    n_partitions = max(
        get_parallelism(manifest_df), manifest_df.count() // _SHARDS_PER_TASK
    )
    return (
        manifest_df.select("path", "start")
        .repartition(n_partitions)
        .mapInArrow(read_partition, schema)
    )
