"""Generate fill-in-the-middle (FIM) examples by splitting a text and moving its middle to the end.

The formats follow Bavarian et al., "Efficient training of language models to fill in the
middle" (2022). All random values derive from a hash of the document ID, so the output is stable
across task retries and repartitioning. Python only finds the byte offsets of the two split points
(`stemwood.llm.swar`) and returns five numbers per text. Spark slices and concatenates the text,
with no shuffle.
"""

from dataclasses import astuple, dataclass
from functools import partial, reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemwood.llm.arrays import CHUNK_BYTES, bounded_slices, flatten_bytes
from stemwood.llm.documents import text_of
from stemwood.llm.swar import UNIT_ENDS, TextUnits, as_words

_SPLIT_FIELDS = [
    "n_units",
    "prefix_bytes",
    "middle_bytes",
    "prefix_chars",
    "middle_chars",
]


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that start each segment. No token may overlap another token or itself."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        tokens = astuple(self)
        if any(token in other for token, other in permutations(tokens, 2)) or any(
            other.startswith(token[start:])
            for token, other in product(tokens, repeat=2)
            for start in range(1, len(token))
        ):
            raise ValueError(
                f"A text could not be restored, as these overlap: {tokens}"
            )


def fill_in_middle(
    docs: DataFrame,
    unit: str = "line",
    seed: int = 7,
    fim_percent: int = 100,
    spm_percent: int = 50,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Split each full ``text`` at two random ``line``, ``word`` or ``char`` boundaries for FIM.

    Adds ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars`` (lengths in code points), and
    ``output``. FIM is applied to ``fim_percent`` of the texts. Of those, ``spm_percent`` use the
    ``spm`` format (suffix, prefix, middle) and the rest use ``psm``. If the two split points are
    equal, the middle is empty.

    The remaining texts stay ``plain``, with null lengths, as do texts that are null, empty,
    contain a sentinel or have no ``doc_id``. All rows are preserved, duplicate rows produce the
    same example, and existing columns with the added names are overwritten. Very long texts get
    no special handling: the task needs about eight times the text's size in memory.
    """
    if unit not in UNIT_ENDS:
        raise ValueError(f"The unit must be one of {list(UNIT_ENDS)}")
    text = text_of()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    hashes = [
        F.conv(digest.substr(8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]
    has_sentinel = reduce(or_, map(text.contains, astuple(sentinels)))
    is_fim = (text != "") & ~has_sentinel & (hashes[2] % 100 < fim_percent)
    fim_format = F.when(hashes[3] % 100 < spm_percent, "spm").otherwise("psm")

    def compute_splits(
        texts: pa.Array, first_hash: pa.Array, second_hash: pa.Array
    ) -> pa.Array:
        hash_pairs = np.stack(
            [arr.fill_null(0).to_numpy() for arr in (first_hash, second_hash)]
        )
        chunks = bounded_slices(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
        return pa.concat_arrays(
            _find_split_points(texts[rows], hash_pairs[:, rows], unit)
            for rows in chunks
        )

    split_udf = F.arrow_udf(
        compute_splits, ", ".join(f"{name} long" for name in _SPLIT_FIELDS)
    ).asNondeterministic()
    # Store the UDF result in a column that is overwritten below, to avoid column name collisions.
    split_df = docs.withColumns(
        {
            "n_units": split_udf(text, *hashes[:2]),
            "form": F.when(is_fim, fim_format).otherwise("plain"),
        }
    )
    cuts = F.col("n_units")
    is_plain = F.col("form") == "plain"
    return split_df.withColumns(
        {
            "n_units": cuts["n_units"],
            "prefix_chars": F.when(~is_plain, cuts["prefix_chars"]),
            "middle_chars": F.when(~is_plain, cuts["middle_chars"]),
            "output": F.when(is_plain, text).otherwise(
                _format_fim_text(text, cuts, sentinels)
            ),
        }
    )


def restore_text(examples: DataFrame, sentinels: Sentinels = Sentinels()) -> DataFrame:
    """Add a ``restored`` column with the original text, using only ``output`` and ``form``."""
    output, form = F.col("output"), F.col("form")

    def extract_between(start_token: str, end_token: str) -> Column:
        return F.substring_index(
            F.substring_index(output, end_token, 1), start_token, -1
        )

    prefix, suffix, middle = astuple(sentinels)
    middle_text = F.substring_index(output, middle, -1)
    return examples.withColumn(
        "restored",
        F.when(
            form == "psm",
            F.concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == "spm",
            F.concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(output),
    )


def _find_split_points(texts: pa.Array, hash_pairs: np.ndarray, unit: str) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    units, chars = map(partial(TextUnits, as_words(data), offsets), (unit, "char"))
    unit_offsets = units.rank(offsets)
    n_units = np.diff(unit_offsets)
    split_offsets = units.select(
        unit_offsets[:-1] + np.sort(hash_pairs % (n_units + 1), axis=0)
    )
    boundaries = np.vstack([offsets[:-1], split_offsets])
    lengths = [*np.diff(boundaries, axis=0), *np.diff(chars.rank(boundaries), axis=0)]
    return pa.StructArray.from_arrays([n_units, *lengths], _SPLIT_FIELDS)


def _format_fim_text(text: Column, cuts: Column, sentinels: Sentinels) -> Column:
    def build_segment(
        sentinel: str, offset: Column, length: Column | None = None
    ) -> Column:
        content = F.substr(text.cast("binary"), offset + 1, length)
        return F.concat(F.lit(sentinel.encode()), content)

    prefix_bytes = cuts["prefix_bytes"]
    middle_bytes = cuts["middle_bytes"]
    prefix = build_segment(sentinels.prefix, F.lit(0), prefix_bytes)
    middle = build_segment(sentinels.middle, prefix_bytes, middle_bytes)
    suffix = build_segment(sentinels.suffix, prefix_bytes + middle_bytes)
    context = F.when(F.col("form") == "spm", F.concat(suffix, prefix))
    return F.concat(context.otherwise(F.concat(prefix, suffix)), middle).cast("string")
