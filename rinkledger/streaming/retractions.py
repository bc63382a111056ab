"""Stateful streaming aggregation with retractions. Spark's built-in streaming aggregates can only emit updates."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rinkledger.sources.schemas import to_ddl


def with_retractions(
    stream: DataFrame,
    group_cols: Sequence[str],
    combine: Callable[[pd.DataFrame], pd.DataFrame],
) -> DataFrame:
    """Aggregate each group with `combine`, keep the result in Spark's state store and emit a changelog.

    `sign` is 1 for inserted rows and -1 for retracted rows. `combine` must preserve the schema, process groups
    independently and give the same result when applied incrementally. It also runs as a map-side combine, so hot
    keys are pre-aggregated before the shuffle. Columns must not contain nulls.
    """
    columns = stream.columns
    dtypes = dict(stream.dtypes)

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        old_state = (
            [pd.DataFrame(dict(zip(columns, state.get)))] if state.exists else []
        )
        new_state = old_state
        for pdf in batches:
            new_state = [combine(pd.concat([*new_state, pdf]))]
        state.update(tuple(new_state[0][name].tolist() for name in columns))
        changelog = pd.concat(
            [*(pdf.assign(sign=-1) for pdf in old_state), new_state[0].assign(sign=1)],
            ignore_index=True,
        )
        yield changelog.drop_duplicates(columns, keep=False)

    combined_df = stream.mapInPandas(
        lambda batches: map(combine, batches), to_ddl(dtypes)
    )
    state_schema = to_ddl({name: f"array<{dtype}>" for name, dtype in dtypes.items()})
    return combined_df.groupBy(*group_cols).applyInPandasWithState(
        update_state,
        to_ddl({**dtypes, "sign": "int"}),
        state_schema,
        "update",
        GroupStateTimeout.NoTimeout,
    )
