"""Adapters for running jobs directly on raw text logs."""

import time
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.job import Job
from eventlens.operators.rows import union_all
from eventlens.sinks.quarantine import quarantine
from eventlens.sinks.store import Commit, Store
from eventlens.sources.feeds import get_feed, parse_valid_lines, find_invalid_lines
from eventlens.sources.logs import LOG_LINES
from eventlens.sources.text import number_lines
from eventlens.streaming.live import CommitCallback, LiveJob

_LINES_TABLE = "lines"


@dataclass(frozen=True)
class TextInputAdapter(LiveJob):
    """Runs a live ``job`` on ``text.read_lines`` or ``text.stream_lines``, one DataFrame per feed.

    Lines are numbered in arrival order. For jobs over typed logs they are also parsed, and invalid
    lines are quarantined in ``bad_lines``. Streams ingest each file only once, even across runs.
    """

    rereads_batch = False

    job: LiveJob

    def prepare(self, *feeds: DataFrame) -> DataFrame:
        return union_all(feeds)

    def update(self, batch_df: DataFrame, commit: Commit) -> None:
        lines = _assign_line_seq(batch_df, commit, _needs_parsing(self.job))
        self.job.update(self.job.prepare(*_parse_input_logs(self.job, lines)), commit)

    def flush(self, commit: Commit) -> None:
        self.job.flush(commit)

    def announce(self, commit: Commit) -> None:
        self.job.announce(commit)

    def following(self, store: Store) -> AbstractContextManager[CommitCallback]:
        return self.job.following(store)

    def result(self, store: Store) -> DataFrame:
        return self.job.result(store)


def run_on_text(job: Job, store: Store, feeds: Sequence[DataFrame]) -> None:
    """Run a batch ``job`` over all lines ingested so far from the streaming ``feeds``.

    Batch jobs need the full log, so new files are first appended to the ``lines`` table. This keeps
    each line's ``seq`` stable as the source directory grows or old files are rotated out.
    """
    _LineIngestJob(_needs_parsing(job)).catch_up(store, feeds)
    if _LINES_TABLE in store.table_names:
        job.run(store, *_parse_input_logs(job, store.read(_LINES_TABLE)))


@dataclass(frozen=True)
class _LineIngestJob(LiveJob):
    rereads_batch = False

    checked: bool

    def prepare(self, *feeds: DataFrame) -> DataFrame:
        return union_all(feeds)

    def update(self, batch_df: DataFrame, commit: Commit) -> None:
        commit.table(_LINES_TABLE, F.lit(int(time.time()))).append(
            _assign_line_seq(batch_df, commit, self.checked)
        )


def _needs_parsing(job: Job) -> bool:
    return job.inputs != (LOG_LINES,)


def _assign_line_seq(raw_lines: DataFrame, commit: Commit, validate: bool) -> DataFrame:
    last_seq = commit.notes.get("last_line_seq", -1)
    lines = commit.cached(number_lines(raw_lines, last_seq))
    max_seq = F.greatest(F.max("seq"), F.lit(last_seq))
    commit.notes["last_line_seq"] = lines.agg(max_seq).first()[0]
    if validate:
        quarantine(find_invalid_lines(lines), commit, table_name="bad_lines")
    return lines


def _parse_input_logs(job: Job, lines: DataFrame) -> list[DataFrame]:
    if not _needs_parsing(job):
        return [lines]
    return [parse_valid_lines(lines, get_feed(log)) for log in job.inputs]
