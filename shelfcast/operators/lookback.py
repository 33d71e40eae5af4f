"""Lags and rolling statistics that share one sort and two window passes.

Spark recomputes a sliding frame for every row, which makes ``avg`` and ``stddev`` over 28 rows the most
expensive step of feature engineering. Instead, the first pass sums each row's trailing week from simple
lags, and the second adds four lagged weekly sums. Unlike differencing cumulative sums, this loses no
precision after a spike, and a null propagates only to the windows that contain it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.schemas import quote_identifier

_OVER_SERIES = "OVER (PARTITION BY id ORDER BY date)"


class LookbackBuilder:
    """Builds lag and rolling SQL expressions for each series, then adds them to a panel together.

    A window of ``size`` rows ends ``nearest`` rows back: 0 includes the current row and 1 excludes it.
    """

    def __init__(self) -> None:
        self._lags: dict[str, str] = {}
        self._block_sums: dict[str, str] = {}
        self._block_squares: dict[str, str] = {}
        self._block_lags: dict[str, str] = {}

    def lag(self, column: str, offset: int) -> str:
        """Return SQL for ``column`` lagged by ``offset`` rows, cast to double."""
        if offset < 0:
            raise ValueError(
                "A lag must not be negative; it would look into the future."
            )
        return _register_lag(self._lags, f"double({column})", f"_{column}", offset)

    def mean(self, column: str, size: int, nearest: int) -> str:
        """Return SQL for the rolling mean over a full window."""
        block_size = _block_length(size)
        block_sums = self._each_block(
            self._block_sum(column, block_size, nearest), block_size, size
        )
        return f"({' + '.join(block_sums)}) / {size}"

    def deviation(self, column: str, size: int, nearest: int) -> str:
        """Return SQL for a full window's sample standard deviation, from within- and between-block sums of squares."""
        block_size = _block_length(size)
        block_sums = self._each_block(
            self._block_sum(column, block_size, nearest), block_size, size
        )
        ss_within = self._each_block(
            self._block_square(column, block_size, nearest), block_size, size
        )
        ss_between = _sum_squared_deviations_sql(
            [f"{total} / {block_size}" for total in block_sums],
            self.mean(column, size, nearest),
        )
        return f"sqrt(try_divide({' + '.join(ss_within)} + {block_size} * ({ss_between}), {size - 1}))"

    def add_to(self, panel_df: DataFrame, feature_exprs: dict[str, str]) -> DataFrame:
        """Add a column for each named expression. The expressions must be built with this builder."""
        passthrough_columns = [
            quote_identifier(name)
            for name in panel_df.columns
            if name not in feature_exprs
        ]
        for helper_exprs in (
            self._lags,
            self._block_sums,
            self._block_squares,
            self._block_lags,
        ):
            if helper_exprs:
                panel_df = panel_df.selectExpr("*", *_alias_expressions(helper_exprs))
        return panel_df.selectExpr(
            *passthrough_columns, *_alias_expressions(feature_exprs)
        )

    def _block_values(self, column: str, block_size: int, nearest: int) -> list[str]:
        return [
            self.lag(column, offset) for offset in range(nearest, nearest + block_size)
        ]

    def _block_sum(self, column: str, block_size: int, nearest: int) -> str:
        name = f"_{column}_sum_{block_size}_from_{nearest}"
        self._block_sums[name] = " + ".join(
            self._block_values(column, block_size, nearest)
        )
        return name

    def _block_square(self, column: str, block_size: int, nearest: int) -> str:
        name = f"_{column}_squares_{block_size}_from_{nearest}"
        mean = f"{self._block_sum(column, block_size, nearest)} / {block_size}"
        self._block_squares[name] = _sum_squared_deviations_sql(
            self._block_values(column, block_size, nearest), mean
        )
        return name

    def _each_block(self, block_col: str, block_size: int, size: int) -> list[str]:
        return [
            _register_lag(self._block_lags, block_col, block_col, offset)
            for offset in range(0, size, block_size)
        ]


def _block_length(size: int) -> int:
    """Return the divisor of ``size`` that minimizes the number of lags across both passes, e.g. 7 for 28."""
    if size < 1:
        raise ValueError("A window must hold at least one row.")
    return next(
        length
        for length in range(1, size + 1)
        if size % length == 0 and length * length >= size
    )


def _register_lag(
    helper_exprs: dict[str, str], expression: str, prefix: str, offset: int
) -> str:
    if offset == 0:
        return expression
    name = f"{prefix}_lag_{offset}"
    helper_exprs[name] = f"lag({expression}, {offset}) {_OVER_SERIES}"
    return name


def _sum_squared_deviations_sql(values: list[str], mean: str) -> str:
    return " + ".join(f"({value} - {mean}) * ({value} - {mean})" for value in values)


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in expressions.items()]
