import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    # A time zone with a fractional offset and a March DST transition exposes code that assumes a UTC session.
    # Allow two attempts per task so that tests can inject a task failure.
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC -Xmn512m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session
