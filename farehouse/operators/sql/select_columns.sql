SELECT
    age AS "Age", fare AS "Fare", parch AS "Parch", pclass AS "Pclass", sibsp AS "SibSp",
    survived AS "Survived"
FROM passengers
