-- The stream ends where one pass over all trips does.
{plans/mode_comparison}
