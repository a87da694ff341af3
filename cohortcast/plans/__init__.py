"""End-to-end plans: the campaign wiring, named reports and file-writing jobs."""
