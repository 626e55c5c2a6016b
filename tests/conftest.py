"""Fixtures shared by all tests."""

import pytest

from plumecast.runtime import create_session
from tests.odd_rows import write_tables_with_edge_cases
from tests.support import get_sample_dir


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "6g",
        # Tests run hundreds of tiny one-off queries, which is fastest with only the JVM's C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Tests also write thousands of tiny files, so skip the checksum files and _SUCCESS markers.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with a half-hour offset and DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, small_dir):
    output_dir = tmp_path_factory.mktemp("odd_tables")
    write_tables_with_edge_cases(small_dir, output_dir)
    return str(output_dir)
