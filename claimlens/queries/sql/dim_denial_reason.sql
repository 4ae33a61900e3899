SELECT
    row_number() OVER (ORDER BY list_order, denial_reason) AS reason_key,
    denial_reason AS denial_reason_code,
    array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(denial_reason, '_')[2:]], ' ')
        AS denial_reason_label,
    root_cause AS rcm_root_cause,
    regexp_replace(split_part(root_cause, ':', 1), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS rcm_stage,
    owner AS accountable_owner, x12_carc_examples, preventability, appealability,
    effort_hours AS effort_hours_per_appeal
FROM reason_taxonomy
