"""Evaluation of saved runs: training logs, forecast errors and the leaderboard."""
