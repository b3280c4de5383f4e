import datetime
import re
from pathlib import Path

from tastetape import cli
from tastetape.registry import discover_jobs
from tests.support import read_output_rows


def test_options_match_job_signatures():
    arguments = "parse_tweet_archive --archive-path a --data-dir d --output-dir o --days 2018-01-02 2018-01-03"
    parser = cli.build_parser(discover_jobs())
    assert parser.parse_args(arguments.split()).days == [
        datetime.date(2018, 1, 2),
        datetime.date(2018, 1, 3),
    ]
    assert parser.parse_args(
        "stream_featured_tweets --feed-path f --output-dir o --follow".split()
    ).follow
    assert "friend_recommendations" in parser.format_help()


def test_runs_job_and_writes_result(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    result_path = str(tmp_path / "picks")
    cli.main(
        [
            "friend_recommendations",
            "--data-dir",
            odd_dir,
            "--user-id",
            "odd-900002",
            "--result",
            result_path,
        ]
    )
    actual = [
        (row["pick_rank"], row["business_id"], row["friend_reviews"])
        for row in read_output_rows(result_path)
    ]
    assert sorted(actual) == [(1, "odd-900002", 2), (2, "unlisted", 1)]
