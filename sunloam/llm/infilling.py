"""Build fill-in-the-middle (FIM) examples by moving a random span to the end, with sentinels.

A model trained on them learns to generate text between a given prefix and suffix (Bavarian et al.,
"Efficient training of language models to fill in the middle", 2022). All random choices derive from
a hash of the document id, so results are deterministic across task retries and reruns.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from sunloam.functions.columns import quoted
from sunloam.llm.content_chunks import (
    TOKENS,
    ChunkingConfig,
    ChunkCache,
    TextUnit,
    UnitIndex,
)
from sunloam.llm.frames import (
    kernel_column,
    to_struct_array,
    sanitize_text,
    temp_column_name,
)

# Example formats: unchanged, prefix-suffix-middle and suffix-prefix-middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"

_SPLIT_POINTS_SCHEMA = "n_units long, prefix_end long, middle_end long"


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for the fill-in-the-middle transformation.

    ``percent`` of texts are transformed, and ``spm_percent`` of those put the suffix first. Splits
    fall on ``unit`` boundaries. Changing ``seed``, e.g. per epoch, resamples formats and splits.
    """

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    unit: TextUnit = TOKENS
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("a percentage lies from 0 to 100")
        is_nested = any(
            left in right for left, right in permutations(self.sentinels, 2)
        )
        has_overlap = any(
            right.startswith(left[start:])
            for left, right in product(self.sentinels, repeat=2)
            for start in range(1, len(left))
        )
        if is_nested or has_overlap:
            raise ValueError("sentinels that can overlap would make examples ambiguous")

    @property
    def sentinels(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


def fill_in_middle(
    docs_df: DataFrame,
    infilling: InfillingConfig = InfillingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Add ``example``, ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars`` columns.

    Both split points are sampled uniformly from all unit boundaries, including the start and end,
    so any segment may be empty. Texts that are empty or contain a sentinel are left plain, and
    plain examples have null prefix and middle lengths. Null text is treated as empty. Rows with the
    same id get the same random draws, and rows with a null id are seeded by their text.
    ``chunking`` does not affect the result.
    """
    temp_columns = [temp_column_name() for _ in range(4)]
    text, digest, splits, form = map(col, temp_columns)
    sampling_key = coalesce(col(quoted(id_column)).cast("string"), text)
    first_draw, second_draw, fim_draw, spm_draw = (
        conv(substring(digest, 8 * index + 1, 8), 16, 10).cast("long")
        for index in range(4)
    )
    is_plain = (text == "") | (fim_draw % 100 >= infilling.percent)
    for sentinel in infilling.sentinels:
        is_plain |= text.contains(sentinel)
    expressions = (
        sanitize_text(text_column),
        sha2(concat(lit(f"{infilling.seed}:"), sampling_key), 256),
        kernel_column(
            lambda: _cutter(infilling.unit, chunking),
            _SPLIT_POINTS_SCHEMA,
            text,
            first_draw,
            second_draw,
        ),
        when(is_plain, PLAIN)
        .when(spm_draw % 100 < infilling.spm_percent, SPM)
        .otherwise(PSM),
    )
    for name, expression in zip(temp_columns, expressions):
        docs_df = docs_df.withColumn(name, expression)

    prefix_chars = splits["prefix_end"]
    middle_chars = splits["middle_end"] - splits["prefix_end"]
    prefix = lit(infilling.prefix), substr(text, lit(1), prefix_chars)
    middle = lit(infilling.middle), substr(text, prefix_chars + 1, middle_chars)
    suffix = lit(infilling.suffix), substr(text, splits["middle_end"] + 1)
    example = (
        when(form == PSM, concat(*prefix, *suffix, *middle))
        .when(form == SPM, concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )
    return docs_df.withColumns(
        {
            "example": example,
            "form": form,
            "n_units": splits["n_units"],
            "prefix_chars": when(form != PLAIN, prefix_chars),
            "middle_chars": when(form != PLAIN, middle_chars),
        }
    ).drop(*temp_columns)


def restore_text(
    example: Column, form: Column, infilling: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from an example and its ``form``."""
    context = substring_index(example, infilling.middle, 1)
    middle = substring_index(example, infilling.middle, -1)

    def split_context(
        first_sentinel: str, second_sentinel: str
    ) -> tuple[Column, Column]:
        body = substr(context, lit(len(first_sentinel) + 1))
        return substring_index(body, second_sentinel, 1), substring_index(
            context, second_sentinel, -1
        )

    psm_prefix, psm_suffix = split_context(infilling.prefix, infilling.suffix)
    spm_suffix, spm_prefix = split_context(infilling.suffix, infilling.prefix)
    return (
        when(form == PSM, concat(psm_prefix, middle, psm_suffix))
        .when(form == SPM, concat(spm_prefix, middle, spm_suffix))
        .otherwise(example)
    )


def _cutter(unit: TextUnit, chunking: ChunkingConfig) -> Callable[..., pa.Array]:
    cache = ChunkCache(unit)

    def compute_split_points(texts: pa.Array, *draws: pa.Array) -> pa.Array:
        index = UnitIndex(texts, chunking, cache)
        low, high = np.sort(
            [draw.to_numpy() % (index.n_units + 1) for draw in draws], axis=0
        )
        return to_struct_array(
            n_units=index.n_units,
            prefix_end=index.characters_in(low),
            middle_end=index.characters_in(high),
        )

    return compute_split_points
