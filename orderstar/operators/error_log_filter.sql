-- Run log lines holding their own stage's error token (case-sensitive).
SELECT * FROM run_log
WHERE (stage = 'ingest' AND contains(message, 'IngestionError'))
   OR (stage = 'transform' AND contains(message, 'TransformationError'))
   OR (stage = 'load' AND contains(message, 'LoadError'))
