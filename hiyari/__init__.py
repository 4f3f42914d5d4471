"""hiyari: driving-safety review analytics on Spark.

Turns detected risk events, per-second GPS timelines, driver scores and
reviewer CSV files into the tables a group review session needs: enriched
risk tables with repeat-location statistics, event trajectories with headings
and speed bands, score trends by age band, and ordered, captioned scene
agendas for every discussion group.  Every job is a lazy DataFrame plan over
whole cohorts; cohort, group, round and event are key columns, never loops.
"""

__all__ = ["config"]
