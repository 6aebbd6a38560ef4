-- Every good behaviour line as a typed row.
SELECT seq, user_id, item_id, category_id, behaviour, make_timestamp(ms * 1000) AS ts FROM behaviour_parsed
