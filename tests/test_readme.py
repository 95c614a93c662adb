"""Test that the README examples run as written and that JOBS.md lists every job."""

import re
from pathlib import Path

from tagtide.jobs.registry import discover_jobs
from tagtide.sources.tables import SCHEMAS, read_table


def test_readme_examples_return_rows(spark, made_up_dir, tmp_path):
    namespace = {
        "spark": spark,
        "lake": str(tmp_path),
        "readings": read_table(spark, made_up_dir, "pump_readings"),
        "write_stream": spark.readStream.schema(SCHEMAS["points"]).parquet(
            f"{made_up_dir}/point*"
        ),
    }
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert all(
        namespace[name].count() > 0
        for name in ("flows", "peaks", "efficiency", "aggregates")
    )


def test_every_job_is_documented():
    job_docs = (
        (Path(__file__).parents[1] / "JOBS.md").read_text().partition("## Loading")[2]
    )
    assert re.findall(r"^\| `(\w+)` \|", job_docs, re.MULTILINE) == list(
        discover_jobs()
    )
