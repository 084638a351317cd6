SELECT *, false AS is_probe FROM training UNION ALL SELECT *, true FROM holdout
