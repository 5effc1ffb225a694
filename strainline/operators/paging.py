"""Apply stored configurations, such as rule sets or models, as compiled expressions."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain, islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from strainline.sources.scratch import create_scratch_folder

CONFIG_BATCH_SIZE = 16

ConfigBatch = Mapping[str, Sequence[Row]]


def apply_in_batches(
    configs_df: DataFrame, name_col: str, apply_fn: Callable[[ConfigBatch], DataFrame]
) -> DataFrame:
    """Run ``apply_fn`` on batches of configurations grouped by ``name_col``; union the results.

    Inlining configurations as literals avoids a join and a shuffle. Each query plan holds up to
    ``CONFIG_BATCH_SIZE`` configurations, which is normally all of them. Larger tables are processed
    one batch at a time to bound memory use and generated code size.
    """
    batches = _iter_config_batches(configs_df, name_col)
    first_batch = next(batches, None)
    second_batch = next(batches, None)
    if first_batch is None:
        return apply_fn({"": []}).limit(0)
    if second_batch is None:
        return apply_fn(first_batch)
    scratch_path = create_scratch_folder(configs_df.sparkSession, "pages")
    for batch in chain([first_batch, second_batch], batches):
        apply_fn(batch).write.mode("append").parquet(scratch_path)
    return configs_df.sparkSession.read.parquet(scratch_path)


def _iter_config_batches(configs_df: DataFrame, name_col: str) -> Iterator[ConfigBatch]:
    grouped_df = configs_df.groupBy(name_col).agg(
        F.collect_list(F.struct(*configs_df.columns))
    )
    config_iter = grouped_df.toLocalIterator()
    while batch := dict(islice(config_iter, CONFIG_BATCH_SIZE)):
        yield batch
