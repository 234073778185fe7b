"""Structured Streaming jobs that incrementally update stored tables.

These jobs must not drop late data, so they use no watermarks. They also keep no executor state,
which would grow without bound. Instead, each micro-batch is aggregated and merged into tables in
shared storage.
"""

from coterie.streaming.accounts import AccountUpsert
from coterie.streaming.activity import CommunityActivity
from coterie.streaming.edges import EdgeIngest, FriendshipUpsert
from coterie.streaming.job import StreamJob
from coterie.streaming.language import LanguageMix
from coterie.streaming.modularity import ModularityTracker
from coterie.streaming.sources import replay, stream_lines

__all__ = [
    "AccountUpsert",
    "CommunityActivity",
    "EdgeIngest",
    "FriendshipUpsert",
    "LanguageMix",
    "ModularityTracker",
    "StreamJob",
    "replay",
    "stream_lines",
]
