-- An aggregate: the amounts of the requests that were not cancelled.
coalesce(sum(amount) FILTER (status <> 'annullata'), 0)::DECIMAL(28, 2)
