WITH chosen AS (FROM ({plans/trips_with_modes}) SEMI JOIN users USING (user_id))
{plans/headline_figures}
