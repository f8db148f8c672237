"""SentencePiece encoding and decoding of a corpus using :mod:`lotledger.llm.transducer`.

The model file is broadcast and compiled once per Python worker. No shuffle is required.
"""

from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.text import quoted
from lotledger.llm.arrays import list_sizes
from lotledger.llm.tasks import map_column, cache_per_worker, text_of
from lotledger.llm.transducer import PieceTransducer, parse_model

_TEXT_BATCH_BYTES = 2 * 2**20


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    verify: bool = False,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text and return the ``keep`` columns, ``ids`` and ``n_tokens``.

    With ``verify``, also decode the ids and add ``round_trip``, true if the result equals the text.
    It is false when the model's normaliser changes the text, as it does for a literal U+2581.

    Null text is treated as empty and produces no ids. The output has one row per input row, and
    the new columns replace ``keep`` columns of the same name.
    """
    get_transducer = _make_transducer_loader(docs.sparkSession, model_file)

    def encode_batch(texts: pa.Array) -> list:
        ids = get_transducer().encode(texts)
        checks = (
            [pc.equal(get_transducer().decode(ids), texts.fill_null(""))]
            if verify
            else []
        )
        return [ids, list_sizes(ids), *checks]

    added_schema = "ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return map_column(
        docs, text_of(text_col), keep, added_schema, encode_batch, _TEXT_BATCH_BYTES
    )


def decode_pieces(
    df: DataFrame,
    model_file: str,
    keep: Sequence[str] = ("doc_id",),
    ids_col: str = "ids",
) -> DataFrame:
    """Decode each row's token ids and return the ``keep`` columns followed by ``text``.

    Null and empty arrays decode to an empty string, and control ids are skipped. Null and
    out-of-vocabulary ids decode to the unknown piece, and invalid UTF-8 bytes to U+FFFD.
    """
    get_transducer = _make_transducer_loader(df.sparkSession, model_file)
    ids = F.col(quoted(ids_col)).try_cast("array<int>")
    return map_column(
        df, ids, keep, "text string", lambda batch: [get_transducer().decode(batch)]
    )


def _make_transducer_loader(
    spark: SparkSession, model_file: str
) -> Callable[[], PieceTransducer]:
    model_bytes = Path(model_file).read_bytes()
    parse_model(model_bytes)
    return cache_per_worker(spark, PieceTransducer, model_bytes)
