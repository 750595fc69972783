"""Brute-force reference implementations used to verify the operators."""

from collections import Counter, defaultdict
from itertools import combinations, count, permutations
from math import sqrt

import numpy as np


def degrees(pairs):
    return Counter(
        node for user, item, *_ in pairs for node in (("user", user), ("item", item))
    )


def single_pass(pairs, k):
    counts = degrees(pairs)
    return [
        pair
        for pair in pairs
        if min(counts["user", pair[0]], counts["item", pair[1]]) >= k
    ]


def k_core(pairs, k):
    while len(filtered := single_pass(pairs, k)) < len(pairs):
        pairs = filtered
    return filtered


def core_numbers(pairs):
    core_by_node = {}
    for k in count(1):
        if not (pairs := k_core(pairs, k)):
            return core_by_node
        core_by_node |= dict.fromkeys(degrees(pairs), k)


def best(scores, n, exclude=()):
    """Return the top ``n`` (id, score) pairs by score, breaking ties by ascending id."""
    candidates = [
        (candidate_id, score)
        for candidate_id, score in scores.items()
        if candidate_id not in exclude
    ]
    return sorted(candidates, key=lambda entry: (-round(entry[1], 9), entry[0]))[:n]


def items_by_user(ratings):
    ratings_by_user = defaultdict(dict)
    for user, item, *rest in ratings:
        ratings_by_user[user][item] = rest[0] if rest else None
    return ratings_by_user


def item_neighbours(ratings, n):
    squared_norms = Counter()
    dot_products = defaultdict(Counter)
    cooccurrences = Counter()
    for user_ratings in items_by_user(ratings).values():
        squared_norms.update({item: stars**2 for item, stars in user_ratings.items()})
        for item, other in permutations(user_ratings, 2):
            dot_products[item][other] += user_ratings[item] * user_ratings[other]
            cooccurrences[item, other] += 1
    rows = []
    for item, item_dots in dot_products.items():
        cosines = {
            other: dot / sqrt(squared_norms[item] * squared_norms[other])
            for other, dot in item_dots.items()
        }
        for rank, (other, cosine) in enumerate(best(cosines, n), 1):
            rows.append((item, rank, other, cooccurrences[item, other], cosine))
    return rows


def similar_users(pairs, min_jaccard, min_items):
    sets = {
        user: set(items)
        for user, items in items_by_user(pairs).items()
        if len(items) >= min_items
    }
    user_pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    return [
        (a, b, common, common / union)
        for a, b, common, union in user_pairs
        if common / union >= min_jaccard
    ]


def adjusted_means(ratings, penalty):
    """Return the global mean plus each user or item bias, fitted by dense ridge regression."""
    column_index = {node: i for i, node in enumerate(degrees(ratings))}
    design = np.zeros((len(ratings), len(column_index)))
    for row, (user, item, *_) in zip(design, ratings, strict=True):
        row[[column_index["user", user], column_index["item", item]]] = 1
    stars = np.array([rating[2] for rating in ratings])
    biases = np.linalg.solve(
        design.T @ design + penalty * np.eye(len(column_index)),
        design.T @ (stars - stars.mean()),
    )
    return {node: float(stars.mean() + biases[i]) for node, i in column_index.items()}


def fit_non_negative(fixed_factors, stars, reg_param, steps=1_500):
    """Solve L2-regularized non-negative least squares by projected gradient descent."""
    fixed_factors = np.array(fixed_factors)
    stars = np.array(stars)
    hessian = fixed_factors.T @ fixed_factors / len(stars) + reg_param * np.eye(
        fixed_factors.shape[1]
    )
    rhs = fixed_factors.T @ stars / len(stars)
    step_size = 1 / np.linalg.norm(hessian)
    vector = np.zeros(fixed_factors.shape[1])
    for _ in range(steps):
        vector = np.maximum(vector - step_size * (hessian @ vector - rhs), 0)
    return vector


def refit_users(ratings, item_factors, reg_param, steps=1_500):
    ratings_by_user = items_by_user(
        rating for rating in ratings if rating[1] in item_factors
    )
    return {
        user: fit_non_negative(
            [item_factors[item] for item in stars],
            list(stars.values()),
            reg_param,
            steps,
        )
        for user, stars in ratings_by_user.items()
    }


def rmse(errors):
    return sqrt(np.mean(np.square(list(errors))))


def training_rmse(ratings, user_factors, item_factors):
    return rmse(
        user_factors[user] @ item_factors[item] - stars
        for user, item, stars, *_ in ratings
    )


def loss(ratings, user_factors, item_factors, reg_param):
    """Return the regularized squared error that explicit-feedback training minimizes."""
    samples = [
        (user_factors[user], item_factors[item], stars)
        for user, item, stars, *_ in ratings
    ]
    return sum(
        (user @ item - stars) ** 2 + reg_param * (user @ user + item @ item)
        for user, item, stars in samples
    )
