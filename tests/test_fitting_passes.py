"""Weather scaling and components are fitted from one reading of the cleaned rows (values are invented)."""

from pyspark.sql import functions as F

from loadcast.operators.features import Levels
from loadcast.plans import prepare
from tests.helpers import frame, typed_row


def test_scaling_and_components_read_the_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(x):
        read.add(1)
        return x

    weather = [(1.0, 2.0, 3.0, 4.0, 5.0), (2.0, 1.0, 5.0, 3.0, 9.0), (4.0, 0.0, 1.0, 8.0, 2.0), (3.0, 7.0, 2.0, 1.0, 1.0)]
    rows = frame(spark, [typed_row(i, "2021-03-01", load=1.0, weather=w) for i, w in enumerate(weather)])
    state = prepare.fit_scaling(rows.withColumn("windspeed", counted("windspeed")), [], Levels(), "max-min")
    assert state.components.fit_rows == 4
    assert read.value == 4
