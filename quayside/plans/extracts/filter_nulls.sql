SELECT * FROM passengers WHERE age IS NULL AND embarked IS NOT NULL
