"""Continuous ingestion of the raw player-line feed."""

from slicewise.streaming.ingest import ingest_player_lines, merge_new_lines

__all__ = ["ingest_player_lines", "merge_new_lines"]
