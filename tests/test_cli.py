"""The command-line entry points run as separate processes, as a scheduler runs them."""

import os
import subprocess
import sys

import duckdb

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    env = dict(os.environ, PYTHONPATH=ROOT)
    proc = subprocess.run([sys.executable, "-m", "rowsmith", *args], cwd=ROOT, env=env, capture_output=True,
                          text=True, timeout=600)
    assert proc.returncode == 0, proc.stderr[-2000:]


def test_cli_scores_and_consolidation_replace_their_output(odd_dir, scratch):
    scores = os.path.join(scratch, "scores")
    for _ in range(2):
        _run("rfm-scores", "--input", f"{odd_dir}/invoice_lines.parquet", "--output", scores)
    n_customers = duckdb.sql(
        f"SELECT count(DISTINCT CustomerID) + max(CASE WHEN CustomerID IS NULL THEN 1 ELSE 0 END) "
        f"FROM '{odd_dir}/invoice_lines.parquet'").fetchall()[0][0]
    assert duckdb.sql(f"SELECT count(*) FROM '{scores}/*.parquet'").fetchall()[0][0] == n_customers

    out = os.path.join(scratch, "by_dish")
    _run("consolidate-orders", "--input", f"{odd_dir}/order_lines.parquet", "--output", out, "--feature-mode", "sum")
    assert any(d.startswith("DISH=") for d in os.listdir(out))
