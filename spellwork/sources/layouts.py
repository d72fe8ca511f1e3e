"""Column definitions for every table: name, type, maximum width in characters and whether a value is required."""

from collections.abc import Sequence
from typing import NamedTuple

from spellwork import vocabulary


class Field(NamedTuple):
    """A column definition for a table or file."""

    name: str
    type: str = "string"
    width: int | None = None
    required: bool = False


Layout = Sequence[Field]


def layout_to_ddl(layout: Layout) -> str:
    """Convert a layout to a DDL schema string for Spark readers."""
    return ", ".join(f"{field.name} {field.type}" for field in layout)


def _required_int(name: str) -> Field:
    return Field(name, "int", required=True)


def _required_bigint(name: str) -> Field:
    return Field(name, "bigint", required=True)


def _required_string(name: str, width: int | None = None) -> Field:
    return Field(name, width=width, required=True)


def _optional_string(name: str, width: int | None = None) -> Field:
    return Field(name, width=width)


_APPLICATION = (
    _required_int("anomes"),
    _required_string("mo_data_movimento", 19),
    _required_int("cfreguesia"),
    _required_string("dfreguesia", 27),
    _required_int("ctipo_movimento"),
    _required_string("dtipo_movimento", 35),
    _required_bigint("ute_id"),
    _optional_string("cnp_pretendida", 8),
    _optional_string("dcnp_pretendida", 65),
    _optional_string("cpp_pretendida", 7),
    _optional_string("dcpp_pretendida", 145),
    _required_string("candidatura_data", 19),
    _required_string("cnacionalidade", 2),
    _required_string("dnacionalidade", 32),
    _required_string("sexo", 1),
    _required_string("chabilitacao_escolar", 2),
    _required_string("dhabilitacao_escolar", 26),
    _required_int("cdeficiencia"),
    _required_string("ddeficiencia", 58),
    _required_int("ccategoria"),
    _required_string("dcategoria", 25),
    _required_int("candidatura_motivo_inscricao"),
    _required_string("candidatura_rinsc", 1),
    _required_string("ute_estado_civil", 1),
    _required_string("dmotivo_inscricao", 86),
    _optional_string("candidatura_int_tempo_nao_insc", 5),
    _optional_string("candidatura_prof_pret_tempo_pratica", 5),
    _optional_string("sit_anterior_prof_tempo_pratica", 5),
    _optional_string("candidatura_local_trabalho", 4),
    _required_string("ute_plano_emprego", 1),
    _required_string("ute_plano_emprego_anterior", 1),
    _optional_string("candidatura_carteira_prof", 4),
    _optional_string("candidatura_formacao_prof", 4),
    _optional_string("candidatura_qualificacao", 4),
    _optional_string("reinscricao_ult_saida_data", 19),
    _optional_string("reinscricao_ult_saida_motivo", 4),
    _optional_string("carea_formacao_tabela_em_activo", 5),
    _optional_string("darea_formacao_tabela_em_activo", 86),
    _optional_string("carea_curso_tabela_em_activo", 5),
    _optional_string("darea_curso_tabela_em_activo", 95),
    _optional_string("colocacao_regime_contrato", 4),
    _optional_string("colocacao_tipo_contrato", 4),
    _optional_string("cnp_anterior", 8),
    _optional_string("dcnp_anterior", 65),
    _optional_string("cpp_anterior", 8),
    _optional_string("dcpp_anterior", 145),
    _required_string("dregime_contrato_pretendido", 8),
    _required_string("sub_rsi", 1),
    _optional_string("ute_curso_estabelec_ens_superior", 6),
    _optional_string("ute_curso_ano_conclusao", 6),
    _optional_string("candidatura_origem", 5),
    _optional_string("cae_anterior", 7),
    _optional_string("dcae_anterior", 167),
    _optional_string("ute_data_nascimento", 19),
    _optional_string("conjuge_estado_civil", 4),
    _optional_string("conjuge_categoria", 4),
    _optional_string("conjuge_estado", 4),
    _optional_string("conjuge_motivo_indisponibilidade", 4),
    _optional_string("candidatura_categoria_anterior", 4),
    _optional_string("candidatura_estado_anterior", 4),
    _optional_string("ute_nr_pessoas_cargo", 4),
    _optional_string("ute_nr_descendentes_cargo", 4),
    _optional_string("candidatura_data_ppe", 19),
    _required_int("ute_idade"),
    _required_int("intervencoes"),
    _optional_string("sub_data_inicio", 19),
    _optional_string("sub_data_fim", 19),
    _optional_string("sub_data_extincao", 19),
    _optional_string("sub_data_suspensao", 19),
)

_CANCELLATION = (
    _required_int("anomes"),
    _required_int("ctipo_movimento"),
    _required_string("dtipo_movimento", 28),
    _required_bigint("ute_id"),
    _required_int("anulacao_motivo"),
    _required_string("dmotivo_anulacao", 89),
    _optional_string("anulacao_data", 19),
)

_CATEGORY_CHANGE = (
    _required_int("anomes"),
    _required_int("ctipo_movimento"),
    _required_string("dtipo_movimento", 19),
    _required_string("mo_data_movimento", 19),
    _required_bigint("ute_id"),
    _required_int("ccategoria"),
    _required_string("dcategoria", 39),
    _optional_string("candidatura_categoria_anterior", 4),
    _optional_string("dcategoria_anterior", 39),
)

_CONVOCATION = (
    _required_int("anomes"),
    _required_int("ctipo_movimento"),
    _required_string("dtipo_movimento", 24),
    _required_string("mo_data_movimento", 19),
    _required_string("convocatoria_em", 19),
    _required_bigint("ute_id"),
    _required_string("convocatoria_tipo", 2),
    _required_string("dtipo_convocatoria", 70),
    _required_int("convocatoria_resultado"),
    _required_string("dresultado_convocatoria", 55),
)

_INTERVENTION = (
    _required_int("anomes"),
    _required_int("ctipo_movimento"),
    _required_string("dtipo_movimento", 24),
    _required_string("mo_data_movimento", 19),
    _optional_string("intervencao_data", 19),
    _required_bigint("ute_id"),
    _required_int("intervencao_codigo"),
    _required_string("intervencao_codigo_d", 89),
    _optional_string("intervencao_ind", 4),
    _optional_string("intervencao_ind_d", 45),
    _required_int("intervencao_resultado"),
    _optional_string("dresultado_intervencao", 74),
)

_INTERVIEW = (
    _required_int("anomes"),
    _required_int("ctipo_movimento"),
    _required_string("dtipo_movimento", 25),
    _required_string("mo_data_movimento", 19),
    _required_string("apresentacao_data", 19),
    _required_bigint("ute_id"),
    _required_bigint("oferta_nr"),
    _required_int("oferta_servico"),
    _required_int("apresentacao_resultado"),
    _required_string("dresultado_apresentacao", 89),
)

# The columns of each register table as they appear in an export file.
EXPORT_LAYOUTS: dict[str, Layout] = {
    vocabulary.APPLICATION: _APPLICATION,
    vocabulary.CANCELLATION: _CANCELLATION,
    vocabulary.CATEGORY_CHANGE: _CATEGORY_CHANGE,
    vocabulary.CONVOCATION: _CONVOCATION,
    vocabulary.INTERVENTION: _INTERVENTION,
    vocabulary.INTERVIEW: _INTERVIEW,
}

# Layouts of the stored tables. Register tables prepend a sequential surrogate key to their export layout.
TABLE_LAYOUTS: dict[str, Layout] = {
    **{
        name: (_required_bigint("table_index"), *layout)
        for name, layout in EXPORT_LAYOUTS.items()
    },
    "export_line": (
        _required_string("file_name"),
        _required_bigint("line_no"),
        Field("line_bytes", "binary", required=True),
    ),
    "model_scores": (
        _required_bigint("application_id"),
        _required_string("model_id"),
        _required_string("train_test_id"),
        Field("ref_date", "date", required=True),
        Field("prob", "double"),
    ),
    "model_configs": (
        _required_string("model_id", 100),
        _required_string("model_type", 35),
        _optional_string("params", 300),
        _required_string("feature_set", 100),
        _required_string("experiment", 100),
    ),
    "train_test_configs": (
        _required_string("model_id", 100),
        _required_string("train_test_id", 100),
        _required_string("split_type", 35),
        Field("action_date", "date", required=True),
        _optional_string("train_timedelta", 35),
    ),
    "municipe": (
        _required_bigint("id"),
        _optional_string("data_insercao", 19),
        _optional_string("data_nascimento", 19),
        _required_int("idade"),
        _optional_string("sexo", 9),
        _optional_string("portador_deficiencia", 4),
        _optional_string("freguesia", 26),
        _optional_string("nacionalidade", 13),
        _optional_string("observacoes"),
    ),
    "municipal_record": (
        _optional_string("id"),
        _required_string("sheet"),
        _optional_string("ultima_data"),
        _optional_string("valor"),
        _optional_string("observacoes"),
    ),
    "sheet_line": (
        _required_string("file_name"),
        _required_bigint("line_no"),
        _required_string("line_text"),
    ),
    "sheet_layout": (
        _required_string("sheet"),
        _required_int("column_no"),
        _required_string("column_name"),
        _required_string("data_type"),
        Field("max_width", "int"),
        Field("required", "boolean", required=True),
    ),
}
