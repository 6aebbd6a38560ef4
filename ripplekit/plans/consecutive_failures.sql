-- Failed-login bursts.
SELECT * FROM failure_bursts
