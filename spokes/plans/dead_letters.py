"""Dead letters: rejected deliveries that wait until someone has looked at them and drained them.

Draining moves letters into an archive, which is also the record of what has left the queue:
waiting are the letters that the archive doesn't hold, repeated ones counted.  So a letter is never
drained twice or shown again, and a valid delivery with the same message id isn't touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.operators.publish import VersionedTable
from spokes.sources import feeds

LETTER_COLUMNS = ["message_id", "publish_time", "delivery_attempt", "data", "reason"]


def dead_letters(messages: DataFrame) -> DataFrame:
    """Rejected deliveries with their raw payload and reason."""
    return feeds.validate_messages(messages).filter(~F.col("valid")).select(*LETTER_COLUMNS)


def waiting_letters(letters: DataFrame, archive: VersionedTable | None = None) -> DataFrame:
    """Letters that haven't been drained into ``archive``."""
    letters = letters.select(*LETTER_COLUMNS)
    drained = archive.read() if archive is not None else None
    return letters if drained is None else letters.exceptAll(drained.select(*LETTER_COLUMNS))


def peek(waiting: DataFrame, n: int) -> DataFrame:
    """The oldest ``n`` waiting letters and the number of all; nothing is consumed."""
    total = waiting.agg(F.count(F.lit(1)).alias("waiting")).withColumn("_one", F.lit(0))
    oldest = waiting.orderBy("publish_time", "message_id", "delivery_attempt", "data").limit(n)
    return oldest.withColumn("_one", F.lit(0)).join(F.broadcast(total), "_one").select(*LETTER_COLUMNS, "waiting")


def drain(letters: DataFrame, archive: VersionedTable) -> DataFrame:
    """Move every waiting letter into ``archive``; return all that it holds.

    Payloads are written before the one commit that takes them off the queue, so a failed drain leaves them waiting.
    """
    waiting = waiting_letters(letters, archive)
    if not archive.exists() or not waiting.isEmpty():
        archive.append(waiting)
    return archive.read()
