-- The quality of each snapshot, without the text of its date.
SELECT * EXCLUDE (snapshot_text) FROM ${stream_quality_report}
