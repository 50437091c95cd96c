"""Build fill-in-the-middle (FIM) training examples by rotating byte ranges in place.

Each text is split at two points and a sentinel is inserted before each segment:
``<P>prefix<M>middle<S>suffix``. Both training formats (Bavarian et al., "Efficient Training of
Language Models to Fill in the Middle") only move the suffix earlier, so each takes one rotation::

    psm   <P>prefix <S>suffix <M>middle
    spm   <S>suffix <P>prefix <M>middle
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from seealso.llm.columns import text_or_empty, with_struct_fields

PLAIN, PSM, SPM = "plain", "psm", "spm"

_EXAMPLE = pa.struct(
    [
        ("n_units", pa.int64()),
        ("form", pa.string()),
        ("prefix_chars", pa.int64()),
        ("middle_chars", pa.int64()),
        ("output", pa.binary()),
    ]
)
_IS_WORD_BYTE = bytes(byte not in b" \t\n\x0b\x0c\r" for byte in range(256))
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# Chunk size for reversals. Extra memory stays within a few times this, regardless of text length.
_SWAP_BYTES = 2**16


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens for the three segments.

    They must not contain or overlap each other, so adjacent text cannot form a spurious sentinel.
    """

    prefix: bytes = b"<P>"
    middle: bytes = b"<M>"
    suffix: bytes = b"<S>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        is_nested = any(inner in outer for inner, outer in permutations(tokens, 2))
        overlaps = any(
            right.startswith(left[start:])
            for left, right in product(tokens, repeat=2)
            for start in range(1, len(left))
        )
        if is_nested or overlaps:
            raise ValueError(
                f"sentinels must not contain or overlap each other: {tokens}"
            )


@dataclass(frozen=True)
class FimConfig:
    """The percentage of texts to transform, and the percentage of those that use SPM format."""

    percent: int = 50
    spm_percent: int = 80
    seed: int = 42
    sentinels: Sentinels = Sentinels()


def apply_fill_in_middle(
    docs: DataFrame, config: FimConfig = FimConfig(), round_trip: bool = False
) -> DataFrame:
    """Add the training text as ``output``, along with its ``form`` and segment lengths.

    ``n_units`` counts the units in a text: each word with its leading whitespace, plus any trailing
    whitespace. The format and two split points between units depend only on the seed and
    ``doc_id``, so results are deterministic across duplicate rows and reruns. Equal split points
    give an empty middle. ``prefix_chars`` and ``middle_chars`` count code points and are null for
    ``plain`` texts. Empty texts stay plain, as do texts containing a sentinel, which could not be
    restored. ``round_trip`` also adds the result of ``restore_texts`` without a second UDF pass.

    Null texts and null ids are treated as empty strings. Texts of any length are processed in full,
    row by row and without a shuffle; empty input returns an empty result. Other columns pass
    through unless an output column has the same name.
    """
    schema = (
        pa.struct([*_EXAMPLE, ("restored", pa.binary())]) if round_trip else _EXAMPLE
    )

    def build_row(text: pa.Scalar, draws: list[int]) -> tuple:
        example = _, form, _, _, output = _build_example(
            bytearray(text.as_buffer()), draws, config
        )
        if round_trip:
            return *example, decode_fim(output.copy(), form, config.sentinels)
        return example

    @F.arrow_udf(from_arrow_type(schema))
    def fim_udf(texts: pa.Array, draws: pa.Array) -> pa.Array:
        return pa.array(
            map(build_row, texts, draws.to_pylist()), schema, size=len(texts)
        )

    examples_df = with_struct_fields(
        docs,
        fim_udf(text_or_empty().cast("binary"), _seeded_random_values(config.seed)),
    )
    binary_columns = (field.name for field in schema if field.type == pa.binary())
    return examples_df.withColumns(
        {name: F.col(name).cast("string") for name in binary_columns}
    )


def restore_texts(examples: DataFrame, sentinels: Sentinels = Sentinels()) -> DataFrame:
    """Add ``restored``, the exact original text reconstructed from ``output`` and ``form`` alone.

    The result is null if either column is null or the output does not match the format. Long texts,
    duplicate rows, empty input and other columns are handled as in ``apply_fill_in_middle``.
    """

    @F.arrow_udf("binary")
    def restore_udf(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        texts = (
            (
                decode_fim(bytearray(output.as_buffer()), form, sentinels)
                if output.is_valid
                else None
            )
            for output, form in zip(outputs, forms.to_pylist())
        )
        return pa.array(texts, pa.binary(), size=len(outputs))

    return examples.withColumn(
        "restored", restore_udf(F.col("output").cast("binary"), "form").cast("string")
    )


def encode_fim(
    text: bytearray, splits: tuple[int, int], form: str, sentinels: Sentinels
) -> bytearray:
    """Convert a text to ``psm`` or ``spm`` format in place, splitting at the two byte offsets."""
    text[splits[1] : splits[1]] = sentinels.suffix
    text[splits[0] : splits[0]] = sentinels.middle
    text[:0] = sentinels.prefix
    middle_pos = splits[0] + len(sentinels.prefix)
    suffix_pos = splits[1] + len(sentinels.prefix) + len(sentinels.middle)
    rotate_in_place(text, middle_pos if form == PSM else 0, suffix_pos, len(text))
    return text


def decode_fim(
    output: bytearray, form: str | None, sentinels: Sentinels
) -> bytearray | None:
    """Invert ``encode_fim`` in place, or return ``None`` if the sentinels do not match ``form``."""
    if form == PLAIN:
        return output
    tokens = sentinels.prefix, sentinels.middle, sentinels.suffix
    prefix_pos, middle_pos, suffix_pos = map(output.find, tokens)
    if form == PSM and 0 == prefix_pos < suffix_pos < middle_pos:
        rotate_in_place(output, suffix_pos, middle_pos, len(output))
    elif form == SPM and 0 == suffix_pos < prefix_pos < middle_pos:
        rotate_in_place(output, 0, prefix_pos, len(output))
    else:
        return None
    for token in reversed(tokens):
        start = output.find(token)
        del output[start : start + len(token)]
    return output


def rotate_in_place(buffer: bytearray, start: int, split: int, end: int) -> None:
    """Swap the blocks before and after ``split`` using the three-reversal algorithm."""
    _reverse_in_place(buffer, start, split)
    _reverse_in_place(buffer, split, end)
    _reverse_in_place(buffer, start, end)


def _reverse_in_place(buffer: bytearray, start: int, end: int) -> None:
    while size := min((end - start) // 2, _SWAP_BYTES):
        head = slice(start, start + size)
        tail = slice(end - size, end)
        buffer[head], buffer[tail] = buffer[tail][::-1], buffer[head][::-1]
        start, end = start + size, end - size


def _seeded_random_values(seed: int) -> Column:
    """Derive four unsigned 32-bit integers from the leading bytes of a hash of the seed and id."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id), 256)
    hex_chunks = (F.substring(digest, start, 8) for start in (1, 9, 17, 25))
    return F.array(*(F.conv(chunk, 16, 10).cast("long") for chunk in hex_chunks))


def _build_example(text: bytearray, draws: list[int], config: FimConfig) -> tuple:
    *split_draws, rate_draw, form_draw = draws
    sentinels = config.sentinels
    unit_ends = _unit_end_offsets(text)
    has_sentinel = (
        sentinels.prefix in text or sentinels.middle in text or sentinels.suffix in text
    )
    if not text or has_sentinel or rate_draw % 100 >= config.percent:
        return len(unit_ends), PLAIN, None, None, text

    split_indices = sorted(draw % (len(unit_ends) + 1) for draw in split_draws)
    prefix_end, middle_end = (
        int(unit_ends[index - 1]) if index else 0 for index in split_indices
    )
    char_counts = _count_code_points(text[:prefix_end]), _count_code_points(
        text[prefix_end:middle_end]
    )
    form = SPM if form_draw % 100 < config.spm_percent else PSM
    return (
        len(unit_ends),
        form,
        *char_counts,
        encode_fim(text, (prefix_end, middle_end), form, sentinels),
    )


def _unit_end_offsets(text: bytearray) -> np.ndarray:
    """Return the exclusive end offset of each unit.

    Only ASCII whitespace delimits units, so a split never falls inside a multibyte character.
    """
    in_word = np.frombuffer(text.translate(_IS_WORD_BYTE), bool)
    is_unit_end = np.ones(len(text), bool)
    is_unit_end[:-1] = in_word[:-1] > in_word[1:]
    return is_unit_end.nonzero()[0] + 1


def _count_code_points(encoded: bytearray) -> int:
    return len(encoded.translate(None, _CONTINUATION_BYTES))
