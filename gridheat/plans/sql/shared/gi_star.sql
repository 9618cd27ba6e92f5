coalesce((w - mean * k) / nullif(sd * sqrt((n * k - k * k) / nullif(n - 1, 0)), 0), 0)
