SELECT * FROM passengers WHERE pclass = 1 AND sex = 'female' AND sibsp::BIGINT + parch > 0
