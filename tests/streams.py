"""Feed, table and checkpoint helpers for streaming job tests."""

from functools import partial

from pastward.sources.feeds import FolderFeed
from pastward.sources.tables import Table
from tests.support import RAW_MESSAGE_SCHEMA, at, collect_multiset, create_df, message

MINUTE_MS = 60_000
MESSAGE_SCHEMA = f"{RAW_MESSAGE_SCHEMA}, appended_at timestamp_ntz"


class Sandbox:
    """Manage feeds, tables and checkpoints in a test's temporary directory."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def feed(self, name, schema):
        return FolderFeed(f"{self.folder}/{name}", schema, name)

    def deliver(self, feed, rows):
        feed.append(create_df(self.spark, feed.schema, rows))

    def paths(self, *names):
        return {name: f"{self.folder}/{name}" for name in (*names, "checkpoint")}

    def job(self, start, *names, **kwargs):
        """Return a function that runs the job until it catches up, passing a sandbox path for each of `names`."""
        start_job = partial(start, self.spark, **self.paths(*names), **kwargs)
        return lambda **overrides: start_job(**overrides).awaitTermination()

    def table(self, name):
        return Table(self.spark, f"{self.folder}/{name}")

    def rows(self, name, *columns):
        return collect_multiset(self.table(name).read(), *columns)

    def forget_last_batch(self):
        """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
        commits_dir = self.folder / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def messages(events):
    return [(seq, message(*fields), at(seq * MINUTE_MS)) for seq, *fields in events]
