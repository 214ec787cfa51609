"""Continuous versions of lap cleaning, the running order and weather
buckets, and the loading of landed result files.

Each stream of tables reads landed Parquet files as they arrive and writes every
micro-batch into a folder of its own; a batch that is repeated after a stop
replaces its folder, so nothing is lost or counted twice.  Readers pick one row
per key and join the sessions, whose rows may land last.  No watermark is used
because no late row may be discarded, whatever its delay.

The ``(spark, data_dir)`` functions run a stream over everything landed so
far (``availableNow``) and return the resulting table.
"""

from paddock.streaming.streams import (
    clean_laps_stream, final_positions_stream, weather_buckets_stream,
    start_clean_laps, start_final_positions, start_weather_buckets,
    load_result_files, start_result_files,
)

__all__ = [
    "clean_laps_stream", "final_positions_stream", "weather_buckets_stream",
    "start_clean_laps", "start_final_positions", "start_weather_buckets",
    "load_result_files", "start_result_files",
]
