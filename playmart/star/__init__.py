"""The star schema: a song-play fact table and four dimensions, derived from staged records."""

from playmart.star.views import StagedStar, Star, StoredStar

__all__ = ["StagedStar", "Star", "StoredStar"]
