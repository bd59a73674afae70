"""Column expressions for stored polynomial models.

Each model is a row with Chebyshev `coefficients`, in ascending order from degree 0, over the
domain [`x_low`, `x_high`].
"""

import pandas as pd
from numpy.polynomial import Chebyshev
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

MODEL_COLUMNS = ("x_low", "x_high", "coefficients")


def evaluate_polynomial(xs: Column) -> Column:
    """Evaluate each row's model at an array of x values, extrapolating outside its domain.

    NumPy vectorizes over the array; a SQL `aggregate` would be interpreted per term for each x.
    """

    @pandas_udf("array<double>")
    def evaluate(
        xs: pd.Series, lows: pd.Series, highs: pd.Series, coeffs: pd.Series
    ) -> pd.Series:
        models = map(Chebyshev, coeffs, zip(lows, highs))
        return pd.Series([model(x) for model, x in zip(models, xs)], dtype=object)

    return evaluate(xs, *MODEL_COLUMNS)
