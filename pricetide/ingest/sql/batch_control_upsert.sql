SELECT batch_id, 'DONE' AS status, arg_max(received_at, msg_offset) AS completed_at,
       if(batch_id IN (SELECT batch_id FROM batch_control), 'updated', 'inserted') AS action
FROM markers GROUP BY batch_id
UNION ALL
SELECT batch_id, status, completed_at, 'kept' FROM batch_control ANTI JOIN markers USING (batch_id)
