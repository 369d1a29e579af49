"""Tests for the command-line interface."""

import json
import os
import subprocess
import sys
import zipfile
from pathlib import Path

import pyspark
import pytest

import tablemirror
from tablemirror.cli import main
from tablemirror.lab.dataset import read
from tests.support import to_multiset, data_dir


@pytest.fixture
def run(capsys):
    def invoke_cli(*args):
        exit_code = main(list(args))
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return invoke_cli


def test_lab_command_lists_and_runs_jobs(spark, run, tmp_path):
    assert "merge_upsert" in [line["job"] for line in run("lab")[1]]
    output_path = str(tmp_path / "plan")
    assert (
        run(
            "lab",
            "mirror_plan",
            "--data-dir",
            data_dir("sf0.001"),
            "--output",
            output_path,
        )[0]
        == 0
    )
    assert spark.read.parquet(output_path).columns == [
        "table_catalog",
        "table_name",
        "action",
    ]


def test_lab_jobs_and_streams_use_named_mirror(spark, mirror, run, tmp_path):
    export = data_dir("sf0.001")
    mirror_args = ["--mirror", mirror.name]
    assert run("lab", "orphan_check", "--data-dir", export, *mirror_args) == (1, [])
    output_args = ["--output", str(tmp_path / "ranges")]
    assert run(
        "lab", "range_repair", "--data-dir", export, *mirror_args, *output_args
    ) == (0, [])
    specimens_df = read(spark, export, "specimens").drop("freezer")
    assert to_multiset(mirror.table("specimens").read()) == to_multiset(specimens_df)

    readings_df = read(spark, export, "readings")
    landing_path = str(tmp_path / "landing")
    readings_df.write.parquet(landing_path)
    for _ in range(2):
        assert run(
            "stream", "append_readings", "--landing", landing_path, *mirror_args
        ) == (0, [])
    assert to_multiset(spark.table(mirror.qualified("readings"))) == to_multiset(
        readings_df
    )


WRITER_SCRIPT = """
from tablemirror import Mirror, build_session
from tablemirror.tables.compaction import compact
spark = build_session(metastore=True)
log = Mirror(spark, "lasting").table("log")
rows = spark.sql(
    "SELECT id, TIMESTAMP_NTZ'2024-03-10 02:30:00' AS `Taken.At`, nullif(id, 0) AS part "
    "FROM range(3)"
)
log.replace(spark.range(1))
log.replace(rows, "part")
log.replace_partitions(rows.where("part = 2").withColumn("id", rows.id * 10), [2])
log.append(rows)
assert compact(log).files_after == 3
log.delete_all()
"""
READER_SCRIPT = """
from pyspark.sql import SparkSession
spark = SparkSession.builder.config("spark.ui.enabled", "false").enableHiveSupport().getOrCreate()
log = spark.table("lasting.log")
print(log.dtypes, sorted(row.id for row in log.collect()))
"""


def test_metastore_mirror_persists_across_processes(tmp_path):
    def run_python(*args):
        env = {**os.environ, "PYTHONPATH": str(Path(tablemirror.__file__).parents[1])}
        result = subprocess.run(
            [sys.executable, *args],
            cwd=tmp_path,
            env=env,
            capture_output=True,
            text=True,
            timeout=300,
        )
        assert result.returncode == 0, result.stderr[-3_000:]
        return result.stdout.strip()

    run_python("-c", WRITER_SCRIPT)
    run_python("-m", "tablemirror", "rollback", "--mirror", "lasting", "log")
    expected_dtypes = [
        ("id", "bigint"),
        ("Taken.At", "timestamp_ntz"),
        ("part", "bigint"),
    ]
    assert run_python("-c", READER_SCRIPT) == f"{expected_dtypes} [0, 0, 1, 1, 2, 20]"


# Stub JDBC driver that throws on connect to show that it was called.
STUB_DRIVER = """
package org.postgresql;
import java.sql.*;
import java.util.Properties;
public class Driver implements java.sql.Driver {
    public Connection connect(String url, Properties login) throws SQLException {
        throw new SQLException("stub reached by " + login.getProperty("user"));
    }
    public boolean acceptsURL(String url) { return true; }
    public DriverPropertyInfo[] getPropertyInfo(String url, Properties login) { return null; }
    public int getMajorVersion() { return 0; }
    public int getMinorVersion() { return 0; }
    public boolean jdbcCompliant() { return false; }
    public java.util.logging.Logger getParentLogger() { return null; }
}
"""


def test_uses_jdbc_driver_from_jars_option(spark, tmp_path):
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(STUB_DRIVER)
    with zipfile.ZipFile(tmp_path / "postgresql.jar", "w") as jar:
        bytecode = compiler.getBytecodes()["org.postgresql.Driver"]
        jar.writestr("org/postgresql/Driver.class", bytes(bytecode))
    package_dir = Path(tablemirror.__file__).parent
    command = [
        Path(pyspark.__file__).parent / "bin" / "spark-submit",
        *[
            "--master",
            "local[1]",
            "--jars",
            "postgresql.jar",
            package_dir / "__main__.py",
        ],
        *[
            "worklist",
            "--url",
            "jdbc:postgresql://db.example/lab",
            "--login-env",
            "LAB",
        ],
    ]
    python_env = {
        "PYTHONPATH": str(package_dir.parent),
        "PYSPARK_PYTHON": sys.executable,
    }
    env = {**os.environ, **python_env, "LAB_USER": "reader", "LAB_PASSWORD": "made-up"}
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, timeout=180
    )
    assert b"stub reached by reader" in result.stdout + result.stderr
