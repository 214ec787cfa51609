"""The racing analyses, each a ``DataFrame -> DataFrame`` function.

Modules: ``curated`` (calendar, entrants, laps, positions, stints, stops,
dashboard exports), ``championship``, ``laps``, ``pits``, ``tyres``,
``weather`` and ``ingest``.
"""
