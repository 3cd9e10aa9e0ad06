"""DuckDB reference queries for the image jobs that use no neural network. Tests compare each job with its query."""

_DECODED = """
checked AS (
    SELECT *, if(octet_length(payload) = 12296, ('0x' || hex(payload[8:8]))::INT, NULL) AS label,
           CASE WHEN payload IS NULL THEN 'missing' WHEN label IS NULL THEN 'bad_length'
                WHEN label > 9 THEN 'bad_label' ELSE 'ok' END AS status
    FROM image_records
),
images AS (
    SELECT record_no, lower(hex(payload[1:4])) AS image_id, label, payload[9:] AS pixels,
           [('0x' || digits)::INT FOR digits IN regexp_extract_all(hex(payload[9:]), '..')] AS bytes
    FROM checked WHERE status = 'ok'
)"""

DECODED_RECORDS = f"""
WITH {_DECODED}
SELECT record_no, status, image_id, images.label, pixels,
       if(status = 'ok', [list_sum(bytes[c * 4096 + 1 : (c + 1) * 4096])::BIGINT FOR c IN range(3)], NULL)
           AS channel_sums
FROM checked LEFT JOIN images USING (record_no)
"""

FIRST_IMAGE_PER_CLASS = f"""
WITH {_DECODED}
SELECT label, record_no, n_images, [bytes[i % 3 * 4096 + i // 3 + 1] FOR i IN range(12288)] AS pixels
FROM (
    SELECT *, count(*) OVER (PARTITION BY label) AS n_images
    FROM images WHERE ('0x' || md5('42:' || record_no)[:8])::BIGINT % 10 <> 0
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY record_no) = 1
)
"""

LEARNING_CURVES = """
SELECT DISTINCT run_id, epoch_no, metric, model_name, metric_value
FROM training_history
UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (train_accuracy, validation_accuracy, train_loss, validation_loss))
WHERE epoch_no BETWEEN 0 AND 19
"""

BEST_EPOCHS = """
SELECT run_id, model_name, epoch_no, (count(*) OVER (PARTITION BY run_id))::INT AS n_epochs,
       validation_accuracy, validation_loss, train_accuracy
FROM (SELECT DISTINCT * FROM training_history)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY validation_accuracy DESC NULLS LAST, epoch_no) = 1
    AND validation_accuracy IS NOT NULL
"""
