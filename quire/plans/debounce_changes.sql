-- Bursts per path: events at most 100 ms apart, chained; the last event by (ts, seq) is the outcome.
WITH ev AS (SELECT DISTINCT seq, path, kind, ts, content FROM file_changes WHERE kind IN ('create', 'modify', 'remove')),
marked AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY path ORDER BY ts, seq) IS NULL
                   OR ts - lag(ts) OVER (PARTITION BY path ORDER BY ts, seq) > INTERVAL 100 MILLISECONDS
                 THEN 1 ELSE 0 END AS brk
  FROM ev),
numbered AS (SELECT *, sum(brk) OVER (PARTITION BY path ORDER BY ts, seq) AS burst FROM marked)
SELECT path, first_ts, last_ts, fire_ts, last.kind AS kind, last.content AS content, last.seq AS last_seq, events
FROM (
  SELECT path, min(ts) AS first_ts, max(ts) AS last_ts, max(ts) + INTERVAL 100 MILLISECONDS AS fire_ts,
    arg_max({'kind': kind, 'content': content, 'seq': seq}, (ts, seq)) AS last, count(*) AS events
  FROM numbered GROUP BY path, burst)
