-- One row for every category that an action counts for.
SELECT *, unnest(category_ids) AS category_id,
    (kind = 'click')::INT AS clicked, (kind = 'order')::INT AS ordered, (kind = 'pay')::INT AS paid
FROM typed_actions
