"""Small staged input files for streaming tests (made-up rows)."""

from __future__ import annotations

import os
import time

INTERACTION_HEADER = "user_id,video_id,event,event_time"
POST_HEADER = "video_id,title,post_time"


def write_files(folder: str, files: list[tuple[str, str, list[str]]]) -> None:
    """Write ``(name, header, lines)`` files with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 1000
    existing = len(os.listdir(folder))
    for i, (name, header, lines) in enumerate(files):
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join([header, *lines]) + "\n")
        stamp = base + 10 * (existing + i)
        os.utime(path, (stamp, stamp))
